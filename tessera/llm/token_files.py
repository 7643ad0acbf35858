"""Token ids of a corpus in searchable, compressed shards.

A shard holds consecutive documents as a wavelet matrix, with the documents'
ids and lengths. It is one row of a compressed Parquet table, so any store that
Spark writes to can keep it and a failed task leaves no half-written shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.vocabulary import Encoder, read_vocabulary
from tessera.llm.wavelet import Plane, WaveletMatrix
from tessera.session import scratch_path
from tessera.sources.tables import read_table

_SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]
    + [("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]
)
_SHARD_SQL = "part int, shard int, n_ids bigint, docs array<bigint>, lengths array<bigint>, zeros array<bigint>, planes array<binary>, ones array<binary>"


def write_token_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2, shard_ids: int = 2_000_000, text: str = "text", id: str = "doc_id") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending
    order of ``id``. ``part`` and ``shard`` order the shards; a shard is closed
    at ``shard_ids`` ids, and a document is never split. Null texts are empty,
    null ids come first, and rows that repeat an id follow one another."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = Encoder(vocabulary), TaskContext.get().partitionId(), 0
        width = max(*encoder.spec["model"]["vocab"].values(), *encoder.added.values(), end_id).bit_length()
        names, lengths, kept, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(kept).astype(np.uint32), width)
            row = {"part": part, "shard": shard, "n_ids": held, "docs": names, "lengths": lengths, "zeros": [p.zeros for p in matrix.planes]}
            return pa.RecordBatch.from_pylist([row | {"planes": [p.bits.tobytes() for p in matrix.planes], "ones": [p.ones.tobytes() for p in matrix.planes]}], _SHARD)

        for batch in batches:
            for block in ragged.blocks(batch, "text", encoder.BLOCK_BYTES):
                ids, first = encoder.encode(block.column(1))
                kept.append(np.insert(ids, first[1:], end_id))
                names += block.column(0).to_pylist()
                lengths += (np.diff(first) + 1).tolist()
                held += len(kept[-1])
                if held >= shard_ids:
                    yield close()
                    names, lengths, kept, held, shard = [], [], [], 0, shard + 1
        if names:
            yield close()

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(encode, _SHARD_SQL).write.option("compression", "zstd").parquet(path)


def _matrix(shard: dict) -> WaveletMatrix:
    parts = zip(shard["planes"], shard["ones"], shard["zeros"], strict=True)
    return WaveletMatrix(shard["n_ids"], [Plane(np.frombuffer(bits, np.uint8), np.frombuffer(ones, "<u4"), zeros) for bits, ones, zeros in parts])


def _each_shard(shards: DataFrame, function, schema: pa.Schema, sql: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(i, 1).to_pylist()[0]), schema)

    return shards.mapInArrow(run, sql)


def shard_starts(shards: DataFrame) -> DataFrame:
    """``part``, ``shard`` and ``base``, the ids in all shards before it. The
    window sorts one small row for each shard."""
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    shards = spark.read.parquet(path)
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def unpack(shard: dict) -> dict:
        first = np.concatenate(([0], np.cumsum(shard["lengths"])))
        ids = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(_matrix(shard).values().astype(np.int32)))
        n = len(shard["docs"])
        return {"part": [shard["part"]] * n, "shard": [shard["shard"]] * n, "doc_id": shard["docs"], "at": first[:-1], "ids": ids}

    rows = _each_shard(shards, unpack, schema, "part int, shard int, doc_id bigint, at bigint, ids array<int>")
    return rows.join(shard_starts(shards), ["part", "shard"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "ids")


def summarize_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) of every document, to compare two copies of
    a corpus without moving its ids."""
    shards = spark.read.parquet(path)
    schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def sum_up(shard: dict) -> dict:
        first = np.concatenate(([0], np.cumsum(shard["lengths"]))).tolist()
        raw = memoryview(_matrix(shard).values().astype("<u4").tobytes())
        n = len(shard["docs"])
        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first, first[1:])]
        return {"part": [shard["part"]] * n, "shard": [shard["shard"]] * n, "doc_id": shard["docs"], "at": first[:-1], "n_tokens": shard["lengths"], "ids_crc32": crc}

    rows = _each_shard(shards, sum_up, schema, "part int, shard int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(shard_starts(shards), ["part", "shard"]).select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``doc_id`` and ``position`` of every occurrence of a token id, found
    without unpacking the documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("position", pa.int64())])

    def look(shard: dict) -> dict:
        first = np.concatenate(([0], np.cumsum(shard["lengths"])))
        at = _matrix(shard).find(token)
        doc = np.searchsorted(first, at, "right") - 1
        return {"doc_id": [shard["docs"][i] for i in doc], "position": at - first[doc]}

    return _each_shard(spark.read.parquet(path), look, schema, "doc_id bigint, position bigint")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents and describe each as read back."""
    path = scratch_path(spark, "token-ids")
    write_token_ids(read_table(spark, data_dir, "documents"), path, read_vocabulary("word_bpe_49k.json"))
    return summarize_token_ids(spark, path)
