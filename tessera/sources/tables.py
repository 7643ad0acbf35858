"""Named Parquet tables in a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes its columns and pushes filters into
    the scan, so callers select and filter freely afterwards."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stream_glob(data_dir: str, name: str) -> str:
    """A glob matching the table's file or folder, usable as a file-stream
    source path (stream sources need a folder or a glob, not a bare file)."""
    path = table_path(data_dir, name)
    return path[:-1] + "[" + path[-1] + "]"
