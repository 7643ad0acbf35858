"""Music catalog records (artist, category, price, title): cheapest price per
category, price arithmetic, typed binding and user predicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import lenient_multiply
from tessera.operators.records import bind_record, row_filter
from tessera.sources.tables import read_table

# The catalog record type, in record order.
CATALOG_RECORD = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table."""
    return read_table(spark, data_dir, "catalog")


def min_price_by(df: DataFrame, key: str = "category", key_name: str | None = None) -> DataFrame:
    """Smallest non-null price per exact ``key`` (null is one group), the key
    column named ``key_name``."""
    return df.groupBy(F.col(key).alias(key_name or key)).agg(F.min("price").alias("min_price"))


def catalog_min_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest non-null price per exact category (null is one group)."""
    return min_price_by(catalog(spark, data_dir))


def catalog_min_price_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same minimum, grouped through the record's key function; the key
    column is named value."""
    typed = bind_record(catalog(spark, data_dir), CATALOG_RECORD)
    return min_price_by(typed, "category", "value")


def catalog_discount_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its price times 0.9 in double arithmetic."""
    df = catalog(spark, data_dir)
    return df.select("title", "artist", "category", (F.col("price") * F.lit(0.9)).alias("price"))


def catalog_price_times_text(spark: SparkSession, data_dir: str, operand: str = "A") -> DataFrame:
    """Price times a text literal; text that is not a number acts as null."""
    df = catalog(spark, data_dir)
    return df.select("title", "artist", "category", lenient_multiply("price", operand).alias("priced"))


def catalog_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows bound by name to (title, artist, category, price); an input
    missing a column or with a non-numeric price is rejected up front."""
    return bind_record(catalog(spark, data_dir), CATALOG_RECORD)


def catalog_pop_filter(spark: SparkSession, data_dir: str, category: str = "Pop") -> DataFrame:
    """Records whose category equals ``category`` exactly, via a predicate."""
    return row_filter(catalog(spark, data_dir), F.col("category") == category)


def catalog_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, priced items and min/max/avg price per exact category."""
    return catalog(spark, data_dir).groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it.

CATALOG_MIN_PRICE_BY_CATEGORY_SQL = "SELECT category, min(price) AS min_price FROM catalog GROUP BY category"

CATALOG_MIN_PRICE_TYPED_SQL = "SELECT category AS value, min(price) AS min_price FROM catalog GROUP BY category"

CATALOG_DISCOUNT_PRICES_SQL = "SELECT title, artist, category, price * 0.9 AS price FROM catalog"

CATALOG_PRICE_TIMES_TEXT_SQL = "SELECT title, artist, category, CAST(NULL AS DOUBLE) AS priced FROM catalog"

CATALOG_TYPED_SQL = "SELECT title, artist, category, price FROM catalog"

CATALOG_POP_FILTER_SQL = "SELECT artist, category, price, title FROM catalog WHERE category = 'Pop'"

CATALOG_PRICE_STATS_SQL = """
SELECT category, count(*) AS items, count(price) AS priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM catalog GROUP BY category
"""
