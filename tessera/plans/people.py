"""People records stored as JSON lines: declared-schema reads that tolerate
bad lines, filters, counts, the oldest women (ties kept) and a quarantine of
rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import (
    PERSON_SCHEMA,
    PERSON_WITH_ADDRESS_SCHEMA,
    integers_ok,
    is_blank,
    objects_in,
    text_records,
)
from tessera.session import scratch_path
from tessera.sources.tables import read_table

PEOPLE_COLUMNS = ["name", "gender", "age"]


def parse_people(lines: DataFrame, schema: T.StructType = PERSON_SCHEMA) -> DataFrame:
    """One row per person in each non-blank line: an object is one person,
    an array one per object in it, text that is not JSON one all-null row.
    Fields that do not fit their declared type are null; others are kept."""
    records = objects_in("value", schema)
    none = F.array(F.lit(None).cast(schema))
    return (
        lines.where(~is_blank("value"))
        .select("file_name", "line_no", F.explode(F.coalesce(records, none)).alias("p"))
        .select("file_name", "line_no", "p.*")
    )


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    """The people_lines table, read with the declared schema."""
    return parse_people(read_table(spark, data_dir, "people_lines"))


def people_declared_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """(file_name, line_no, name, gender, age) for every person read."""
    return people(spark, data_dir)


def people_address_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``people_declared_read`` plus the nested address, flattened."""
    df = parse_people(read_table(spark, data_dir, "people_lines"), PERSON_WITH_ADDRESS_SCHEMA)
    return df.select("file_name", "line_no", *PEOPLE_COLUMNS, "address.city", "address.state", "address.street", "address.zip")


def people_over_25(spark: SparkSession, data_dir: str, age: int = 25) -> DataFrame:
    """People with age above ``age`` (null ages dropped)."""
    return people(spark, data_dir).where(F.col("age") > age).select(*PEOPLE_COLUMNS)


def people_aged_26_to_49(spark: SparkSession, data_dir: str, low: int = 25, high: int = 50) -> DataFrame:
    """Both ends excluded (``between`` would include them)."""
    return people(spark, data_dir).where((F.col("age") > low) & (F.col("age") < high)).select(*PEOPLE_COLUMNS)


def people_female(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """People whose gender equals ``gender`` exactly."""
    return people(spark, data_dir).where(F.col("gender") == gender).select(*PEOPLE_COLUMNS)


def people_count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact gender value; null is one group."""
    return people(spark, data_dir).groupBy("gender").count()


def people_count_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per address state; no address is the null group."""
    return people_address_read(spark, data_dir).groupBy("state").count()


OLDEST_OF_GENDER_SQL = """
SELECT name, age FROM people
WHERE gender = :gender AND age = (SELECT max(age) FROM people WHERE gender = :gender)
"""


def people_oldest_female(spark: SparkSession, data_dir: str, gender: str = "F") -> DataFrame:
    """Every row of ``gender`` at that gender's greatest age, ties kept: an
    uncorrelated scalar subquery, computed once and compared in every task.
    The gender is bound as a SQL parameter."""
    people(spark, data_dir).createOrReplaceTempView("people")
    return spark.sql(OLDEST_OF_GENDER_SQL, args={"gender": gender})


def classify_people_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason, value) for non-blank lines that are not valid
    records: 'malformed' when not JSON or not an object or array of objects,
    else 'bad_age' when some age is present and not a 32-bit JSON integer."""
    reason = F.when(text_records("value", "age").isNull(), F.lit("malformed")).when(~integers_ok("value", "age"), F.lit("bad_age"))
    return (
        lines.where(~is_blank("value"))
        .select("file_name", "line_no", reason.alias("reason"), "value")
        .where(F.col("reason").isNotNull())
    )


def people_rejected_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rejected lines with their reason. The quarantine folder (a new folder
    under the checkpoint directory unless given) also keeps each raw line so
    it can be repaired and loaded again."""
    target = quarantine or scratch_path(spark, "people-quarantine")
    classify_people_lines(read_table(spark, data_dir, "people_lines")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "reason")


# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it. PEOPLE_PARSED_SQL is the shared read.

PEOPLE_ELEMENTS_SQL = r"""
WITH docs AS (
  SELECT file_name, line_no, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM people_lines WHERE regexp_matches(value, '[^ \t\n\v\f\r]'))
SELECT file_name, line_no, unnest(
  CASE WHEN json_type(j) = 'OBJECT' THEN [j]
       WHEN json_type(j) = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
       THEN json_extract(j, '$[*]')
       ELSE [CAST(NULL AS JSON)] END) AS e
FROM docs
"""

PEOPLE_PARSED_SQL = f"""
SELECT file_name, line_no, e->>'$.name' AS name, e->>'$.gender' AS gender,
       CASE WHEN json_type(e, '$.age') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(e->>'$.age' AS INTEGER) END AS age,
       e->>'$.address.city' AS city, e->>'$.address.state' AS state,
       e->>'$.address.street' AS street, e->>'$.address.zip' AS zip
FROM ({PEOPLE_ELEMENTS_SQL})
"""

PEOPLE_DECLARED_READ_SQL = f"SELECT file_name, line_no, name, gender, age FROM ({PEOPLE_PARSED_SQL})"

PEOPLE_ADDRESS_READ_SQL = PEOPLE_PARSED_SQL

PEOPLE_OVER_25_SQL = f"SELECT name, gender, age FROM ({PEOPLE_PARSED_SQL}) WHERE age > 25"

PEOPLE_AGED_26_TO_49_SQL = f"SELECT name, gender, age FROM ({PEOPLE_PARSED_SQL}) WHERE age > 25 AND age < 50"

PEOPLE_FEMALE_SQL = f"SELECT name, gender, age FROM ({PEOPLE_PARSED_SQL}) WHERE gender = 'F'"

PEOPLE_COUNT_BY_GENDER_SQL = f"SELECT gender, count(*) AS count FROM ({PEOPLE_PARSED_SQL}) GROUP BY gender"

PEOPLE_COUNT_BY_STATE_SQL = f"SELECT state, count(*) AS count FROM ({PEOPLE_PARSED_SQL}) GROUP BY state"

PEOPLE_OLDEST_FEMALE_SQL = f"""
WITH p AS ({PEOPLE_PARSED_SQL})
SELECT name, age FROM p WHERE gender = 'F' AND age = (SELECT max(age) FROM p WHERE gender = 'F')
"""

PEOPLE_REJECTED_LINES_SQL = r"""
WITH docs AS (
  SELECT file_name, line_no, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM people_lines WHERE regexp_matches(value, '[^ \t\n\v\f\r]')),
shaped AS (
  SELECT file_name, line_no,
    CASE WHEN json_type(j) = 'OBJECT' THEN [j]
         WHEN json_type(j) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
         THEN json_extract(j, '$[*]') END AS es
  FROM docs)
SELECT file_name, line_no,
  CASE WHEN es IS NULL THEN 'malformed'
       WHEN NOT coalesce(list_bool_and(list_transform(es, lambda x:
              json_type(x, '$.age') IS NULL OR json_type(x, '$.age') = 'NULL'
              OR (json_type(x, '$.age') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(x->>'$.age' AS INTEGER) IS NOT NULL))), true)
       THEN 'bad_age' END AS reason
FROM shaped WHERE reason IS NOT NULL
"""
