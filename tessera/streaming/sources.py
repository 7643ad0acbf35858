"""Stream sources.

``file_stream`` watches a folder (or glob) of Parquet files; every new file is
new input, and the checkpoint records which files were consumed.
``message_stream`` subscribes to one topic of a message broker from the
earliest offset, reading committed messages only, and decodes the value as
text; with ``format="parquet"`` it reads a folder of files with the same
columns (topic, partition, offset, msg_key, value), which is how it runs
without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType | str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` (a folder or glob) as a stream with
    ``schema``; ``max_files_per_trigger`` caps each micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def message_stream(
    spark: SparkSession,
    topic: str,
    path_or_servers: str,
    format: str = "kafka",
    schema: T.StructType | str | None = None,
    max_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of ``topic`` as (topic, partition, offset, msg_key, value, produced_at)."""
    if format == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", path_or_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("kafka.isolation.level", "read_committed")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("value"),
            F.col("timestamp").alias("produced_at"),
        )
    stream = file_stream(spark, path_or_servers, schema, max_per_trigger)
    return stream.where(F.col("topic") == topic).withColumn("value", F.col("value").cast("string"))
