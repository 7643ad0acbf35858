"""Line search and counts over plain text files stored one row per line
(file_name, line_no, value). Matching is a case-sensitive literal substring
test. Every count is a filter plus a partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import contains_literal, split_whitespace
from tessera.session import scratch_path
from tessera.sources.tables import read_table

WORD = "diamond"


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text_lines table."""
    return read_table(spark, data_dir, "text_lines")


def count_rows(df: DataFrame, name: str = "lines") -> DataFrame:
    """One row holding the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def text_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all text files, empty and repeated lines included."""
    return count_rows(lines(spark, data_dir))


def diamond_line_count(spark: SparkSession, data_dir: str, word: str = WORD) -> DataFrame:
    """Lines containing ``word`` (case-sensitive substring)."""
    return count_rows(lines(spark, data_dir).where(contains_literal("value", word)))


def lines_without_diamond(spark: SparkSession, data_dir: str, word: str = WORD) -> DataFrame:
    """Lines not containing ``word``."""
    return count_rows(lines(spark, data_dir).where(~contains_literal("value", word)))


def glob_data_diamond_count(spark: SparkSession, data_dir: str, suffix: str = ".data", word: str = WORD) -> DataFrame:
    """Matching lines of the files matching ``*<suffix>``, read as one input."""
    rows = lines(spark, data_dir).where(F.col("file_name").endswith(suffix))
    return count_rows(rows.where(contains_literal("value", word)))


def line_counts(lines_df: DataFrame, paths: DataFrame | Sequence[str]) -> DataFrame:
    """One line count per requested path, in request order, 0 for a path
    with no lines; a path asked twice is reported twice. No paths is an error."""
    spark = lines_df.sparkSession
    if not isinstance(paths, DataFrame):
        if len(paths) == 0:
            raise ValueError("line counts need at least one path")
        paths = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "arg long, file_name string")
    elif paths.isEmpty():
        raise ValueError("line counts need at least one path")
    counts = lines_df.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    return paths.join(counts, "file_name", "left").select(
        "file_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def line_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count of every file named in the table; no file is an error."""
    df = lines(spark, data_dir)
    if df.isEmpty():
        raise ValueError("line counts need at least one path")
    return df.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token, exactly as written."""
    words = lines(spark, data_dir).select(F.explode(split_whitespace("value")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def file_matches(df: DataFrame, word: str = WORD) -> DataFrame:
    """Per file: lines and lines containing ``word``."""
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(contains_literal("value", word), True)).alias("matching"),
    )


def diamond_lines_per_file(spark: SparkSession, data_dir: str, word: str = WORD) -> DataFrame:
    """Lines and matching lines per file."""
    return file_matches(lines(spark, data_dir), word)


def word_index(lines_df: DataFrame) -> DataFrame:
    """Per word and file: its occurrences and the numbers of the lines that have
    it, in ascending order. Words are those of ``word_counts``."""
    words = lines_df.select("file_name", "line_no", F.explode(split_whitespace("value")).alias("word")).where(F.col("word") != "")
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "file_name").agg(F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("lines"))


def indexed_lines(index: DataFrame, part: str) -> DataFrame:
    """``file_name`` and ``line_no`` of every line with a word that contains
    ``part``, each once, from a ``word_index`` alone."""
    return index.where(contains_literal("word", part)).select("file_name", F.explode("lines").alias("line_no")).distinct()


def text_search_index(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The word index of all text files, written to ``table`` (a new folder under
    the checkpoint directory unless given) for ``indexed_lines`` to search."""
    path = table or scratch_path(spark, "word-index")
    # Sorted files let a search for one word skip most of them.
    word_index(lines(spark, data_dir)).sortWithinPartitions("word", "file_name").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it.

TEXT_LINE_TOTAL_SQL = "SELECT count(*) AS lines FROM text_lines"

DIAMOND_LINE_COUNT_SQL = "SELECT count(*) AS lines FROM text_lines WHERE contains(value, 'diamond')"

LINES_WITHOUT_DIAMOND_SQL = "SELECT count(*) AS lines FROM text_lines WHERE NOT contains(value, 'diamond')"

GLOB_DATA_DIAMOND_COUNT_SQL = """
SELECT count(*) AS lines FROM text_lines WHERE ends_with(file_name, '.data') AND contains(value, 'diamond')
"""

LINE_COUNTS_PER_FILE_SQL = "SELECT file_name, count(*) AS lines FROM text_lines GROUP BY file_name"

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

DIAMOND_LINES_PER_FILE_SQL = """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE contains(value, 'diamond')) AS matching
FROM text_lines GROUP BY file_name
"""

STREAMING_LINE_SEARCH_SQL = DIAMOND_LINES_PER_FILE_SQL

TEXT_SEARCH_INDEX_SQL = r"""
SELECT word, file_name, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines FROM (
  SELECT file_name, line_no, unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word, file_name
"""
