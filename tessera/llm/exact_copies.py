"""Drop texts that were seen before, in this load or in any earlier one.

The digests of all kept texts live in a table bucketed and sorted by digest.
New rows are reduced to one per digest, compared with the index by a
sort-merge anti join that leaves the index where it lies, and what is new is
appended. Only Spark SQL functions touch the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.tables import read_table


def text_digest(text: str) -> Column:
    """SHA-256 of the unchanged text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


class DigestIndex:
    """Digests of kept texts with the id of the row that stays.

    The files under ``path`` are the index; opening the same path in a later
    session continues it. ``buckets`` is fixed when the first rows are written
    and must be the same on each opening. One load may append at a time.
    Repeating a load that was already appended gives the same result again."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.name = spark, f"digest_index_{uuid.uuid4().hex[:12]}"
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, keepers: DataFrame) -> None:
        """Add the rows (``digest``, ``keep_id``) whose digest is not there yet."""
        new = keepers.join(self.read().hint("merge"), "digest", "left_anti")
        # The table cannot be written while the same plan reads it.
        fresh = new.select("digest", "keep_id").checkpoint()
        fresh.write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Append the texts of ``docs`` to the index and say of every row whether it stays.

    Returns ``id``, ``keep_id`` (id of the row that stays), ``group_size``
    (rows of ``docs`` with this text), ``kept`` and ``text_sha256``. Of equal
    texts the row with the largest id stays, or the one that an earlier load
    kept. A null text equals an empty one. A null id stays only if no equal
    text has an id. Rows that repeat both id and text are all marked alike;
    ``drop_copies`` leaves one of them."""
    rows = docs.select(F.col(id).alias("_id"), text_digest(text).alias("digest"))
    groups = rows.groupBy("digest").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size"))
    index.append_new(groups.select("digest", "keep_id"))
    kept = index.read().select("digest", "keep_id")
    sizes = groups.select("digest", "group_size").join(kept, "digest")
    return rows.join(sizes, "digest").select(
        F.col("_id").alias(id), "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_copies(docs: DataFrame, index: DigestIndex, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one for each text that is new to the
    index, with all their columns. Rows are reduced to one per text within each
    task before they are shuffled, so a text that makes up a third of the table
    costs no task more than the others."""
    row = F.struct(*[docs[c] for c in docs.columns])
    best = docs.select(text_digest(text).alias("digest"), F.col(id).alias("_id"), row.alias("_row"))
    best = best.groupBy("digest").agg(F.max_by("_row", F.struct(F.col("_id").isNotNull(), "_id")).alias("_row"), F.max("_id").alias("_id"))
    groups = docs.select(text_digest(text).alias("digest"), F.col(id).alias("keep_id")).groupBy("digest").agg(F.max("keep_id").alias("keep_id"))
    index.append_new(groups)
    kept = index.read().select("digest", "keep_id")
    stays = (best["digest"] == kept["digest"]) & best["_id"].eqNullSafe(kept["keep_id"])
    return best.join(kept, stays, "left_semi").select("_row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical documents and which document of each stays, by a
    new index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return mark_copies(read_table(spark, data_dir, "documents"), index)


#: The groups of ``document_copies``.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
