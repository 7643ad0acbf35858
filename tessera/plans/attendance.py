"""Attendance lists (cohort_id, user_id, item): overlaps between two users,
recommendations within cohorts and pairwise overlap counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import sets
from tessera.sources.tables import read_table


def attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attendance table."""
    return read_table(spark, data_dir, "attendance")


def items_of(df: DataFrame, user: int) -> DataFrame:
    """All item rows of one user, repeats and nulls kept; the user filter is
    pushed into the scan."""
    return df.where(F.col("user_id") == user).select("item")


def attendance_union_all(spark: SparkSession, data_dir: str, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Every item row of users A and B, repeats and nulls kept."""
    df = attendance(spark, data_dir)
    return sets.union_all(items_of(df, user_a), items_of(df, user_b))


def attendance_union_distinct(spark: SparkSession, data_dir: str, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Items held by A or B, each once."""
    df = attendance(spark, data_dir)
    return sets.union_distinct(items_of(df, user_a), items_of(df, user_b))


def attendance_intersect(spark: SparkSession, data_dir: str, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Items held by both A and B, each once (null matches null)."""
    df = attendance(spark, data_dir)
    return sets.intersect(items_of(df, user_a), items_of(df, user_b))


def attendance_subtract(spark: SparkSession, data_dir: str, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Rows of A whose item B lacks; A's duplicates of those stay."""
    df = attendance(spark, data_dir)
    return sets.subtract(items_of(df, user_a), items_of(df, user_b), "item")


def attendance_exclusive(spark: SparkSession, data_dir: str, user_a: int = 1, user_b: int = 2) -> DataFrame:
    """Items only A holds, tagged A, and items only B holds, tagged B."""
    df = attendance(spark, data_dir)
    only_a, only_b = sets.exclusive_items(items_of(df, user_a), items_of(df, user_b), "item")
    return only_a.select(F.lit(user_a).cast("bigint").alias("user_id"), "item").unionByName(
        only_b.select(F.lit(user_b).cast("bigint").alias("user_id"), "item")
    )


def attendance_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, items every other member holds and the member lacks."""
    return sets.recommend_missing(attendance(spark, data_dir), "cohort_id", "user_id", "item")


def cohort_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and first-only item counts for every ordered pair in a cohort."""
    return sets.pair_overlap(attendance(spark, data_dir), "cohort_id", "user_id", "item")


def similar_items(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per item, the k others whose attendees overlap most with its own."""
    similar = sets.most_similar(attendance(spark, data_dir), "item", "user_id", k)
    return similar.select("item", F.col("rank").cast("int"), F.col("other").alias("similar_item"), F.col("shared").alias("shared_users"), "similarity")


def item_bundles(spark: SparkSession, data_dir: str, percent: int = 5) -> DataFrame:
    """Sets of three or more items that at least ``percent`` of all users, and no
    fewer than two, attended in full."""
    bundles = sets.frequent_sets(attendance(spark, data_dir), "item", "user_id", percent)
    return bundles.where(F.size("items") >= 3).select("items", F.col("members").alias("users"), "share")


# Reference SQL (DuckDB dialect) stating each query's result for users 1 and
# 2; the tests compare the Spark jobs with it.

ATTENDANCE_UNION_ALL_SQL = "SELECT item FROM attendance WHERE user_id IN (1, 2)"

ATTENDANCE_UNION_DISTINCT_SQL = "SELECT DISTINCT item FROM attendance WHERE user_id IN (1, 2)"

ATTENDANCE_INTERSECT_SQL = """
SELECT DISTINCT a.item FROM attendance a
WHERE a.user_id = 1 AND EXISTS (SELECT 1 FROM attendance b WHERE b.user_id = 2 AND b.item IS NOT DISTINCT FROM a.item)
"""

ATTENDANCE_SUBTRACT_SQL = """
SELECT a.item FROM attendance a
WHERE a.user_id = 1 AND NOT EXISTS (SELECT 1 FROM attendance b WHERE b.user_id = 2 AND b.item IS NOT DISTINCT FROM a.item)
"""

ATTENDANCE_EXCLUSIVE_SQL = """
SELECT a.user_id, a.item FROM attendance a
WHERE a.user_id IN (1, 2) AND NOT EXISTS (
  SELECT 1 FROM attendance b WHERE b.user_id = 3 - a.user_id AND b.item IS NOT DISTINCT FROM a.item)
"""

ATTENDANCE_RECOMMENDATIONS_SQL = """
WITH held AS (SELECT DISTINCT cohort_id, user_id, item FROM attendance WHERE item IS NOT NULL),
members AS (SELECT DISTINCT cohort_id, user_id FROM attendance),
sizes AS (SELECT cohort_id, count(*) AS n FROM members GROUP BY cohort_id),
holders AS (SELECT cohort_id, item, count(*) AS k FROM held GROUP BY cohort_id, item)
SELECT m.cohort_id, m.user_id, h.item
FROM members m JOIN sizes s USING (cohort_id) JOIN holders h USING (cohort_id)
WHERE s.n >= 2 AND h.k = s.n - 1
  AND NOT EXISTS (SELECT 1 FROM held x WHERE x.cohort_id = m.cohort_id AND x.user_id = m.user_id AND x.item = h.item)
"""

COHORT_PAIR_OVERLAP_SQL = """
WITH held AS (SELECT DISTINCT cohort_id, user_id, item FROM attendance WHERE item IS NOT NULL),
members AS (SELECT DISTINCT cohort_id, user_id FROM attendance),
own AS (SELECT cohort_id, user_id, count(*) AS n FROM held GROUP BY cohort_id, user_id),
shared AS (SELECT a.cohort_id, a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
           FROM held a JOIN held b ON a.cohort_id = b.cohort_id AND a.item = b.item AND a.user_id <> b.user_id
           GROUP BY 1, 2, 3)
SELECT a.cohort_id, a.user_id AS user_a, b.user_id AS user_b,
       coalesce(s.shared, 0) AS shared, coalesce(o.n, 0) - coalesce(s.shared, 0) AS only_a
FROM members a JOIN members b ON a.cohort_id = b.cohort_id AND a.user_id <> b.user_id
LEFT JOIN shared s ON s.cohort_id = a.cohort_id AND s.user_a = a.user_id AND s.user_b = b.user_id
LEFT JOIN own o ON o.cohort_id = a.cohort_id AND o.user_id = a.user_id
"""

SIMILAR_ITEMS_SQL = """
WITH held AS (SELECT DISTINCT item, user_id FROM attendance WHERE item IS NOT NULL),
n AS (SELECT item, count(*) AS n FROM held GROUP BY item),
p AS (SELECT a.item, b.item AS similar_item, count(*) AS shared_users
      FROM held a JOIN held b ON a.user_id = b.user_id AND a.item <> b.item GROUP BY 1, 2)
SELECT p.item, CAST(row_number() OVER (PARTITION BY p.item ORDER BY shared_users / (x.n + y.n - shared_users) DESC, similar_item) AS INTEGER) AS rank,
       similar_item, shared_users, shared_users / (x.n + y.n - shared_users) AS similarity
FROM p JOIN n x ON x.item = p.item JOIN n y ON y.item = similar_item QUALIFY rank <= 5
"""
