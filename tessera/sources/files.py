"""File sources: text lines, whole files and JSON, plus generic table scans.

All readers are lazy DataFrame reads; Spark splits large files into tasks,
prunes unread columns and pushes filters to formats that support it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.json import STANDARD_JSON, VOTE_SCHEMA, parse_records


def text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line (column ``value``) of a file, a folder, a glob such
    as ``dir/*.data`` or a list of them, all read as one input."""
    return spark.read.text(path if isinstance(path, str) else list(path))


def text_lines_with_source(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """As ``text_lines`` plus the path of the file each line came from."""
    return text_lines(spark, path).select(F.col("_metadata.file_path").alias("file_name"), "value")


def whole_text_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per file: (file_name, modified_at, content)."""
    df = spark.read.text(path if isinstance(path, str) else list(path), wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema: fields sorted by name, all
    nullable, whole numbers as long, nested objects as structs."""
    return spark.read.options(**STANDARD_JSON).json(path)


def json_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines read with a declared schema (names, order and types).
    Mistyped fields become null and the rest of the record is kept."""
    return spark.read.options(**STANDARD_JSON).schema(schema).json(path, mode="PERMISSIVE")


def json_strict_documents(spark: SparkSession, path: str, schema: T.StructType = VOTE_SCHEMA) -> DataFrame:
    """Each file is one JSON document holding an object or an array of
    objects; one row per object, with its file and 0-based position.
    Malformed JSON or a mistyped field fails the job."""
    docs = whole_text_files(spark, path)
    parsed = parse_records("content", schema, strict=True)
    return docs.select("file_name", F.posexplode(parsed).alias("position", "r")).select(
        "file_name", F.col("position").cast("int").alias("position"), "r.*"
    )


def table_scan(
    spark: SparkSession, format: str, columns: Sequence[str], options: dict[str, str] | None = None, path: str | None = None
) -> DataFrame:
    """Read chosen columns of a table from any data source format (Parquet,
    ORC, JDBC or a connector on the classpath)."""
    reader = spark.read.format(format).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return df.select(*columns)


def table_key_scan(
    spark: SparkSession,
    format: str,
    columns: Sequence[str],
    key: str,
    value: object,
    options: dict[str, str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Rows of one key; the equality filter is pushed to the source."""
    return table_scan(spark, format, list(dict.fromkeys([*columns, key])), options, path).where(
        F.col(key) == F.lit(value)
    ).select(*columns)


def line_counts_for_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One (argument, path, lines) row per path argument, in argument order:
    an empty file counts 0, a glob counts all its matches, a repeated path is
    reported twice. No paths is an error."""
    if not paths:
        raise ValueError("give at least one path")
    counts = [
        text_lines(spark, p).agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(i).alias("argument"), F.lit(p).alias("path"), "lines"
        )
        for i, p in enumerate(paths)
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
