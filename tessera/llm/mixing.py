"""Mix sources to target weights by repeating documents.

Each source gets a mean repetition rate: its share of the target over what it
has. A document's count is drawn from the Poisson distribution of that mean by
inverting it at a number hashed from seed and document, so a rerun, a retried
task or another cluster draws the same counts. The copies are then dealt into
one random order over all sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.sources.tables import read_table


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) hashed from the parts."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson distribution, up to where the
    rest is below 1e-15. A count is the number of steps at or under a uniform
    number. Terms are built from logarithms, so large means do not underflow."""
    last = F.ceil(mean + 9 * F.sqrt(mean) + 25).cast("int")
    start = F.struct((-mean).alias("log"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(mean) - F.log(k.cast("double"))
        total = acc["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(acc["steps"], F.array(total)).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), last), start, step)["steps"]).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5, text: str = "text", source: str = "source", epochs: float = 1.0) -> DataFrame:
    """``_source``, ``bytes``, ``weight`` (shares, sum 1) and ``rate`` (mean
    copies of a document) of each source; null is a source like any other.

    ``weights`` has the columns ``source`` and ``weight``; a source that it
    does not list gets none. Without it a source weighs its bytes to ``power``,
    which lifts small sources. The mix has ``epochs`` times the bytes of
    ``docs``."""
    size = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("bytes"))
    if weights is None:
        size = size.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(power)))
    else:
        given = weights.groupBy(F.col("source").alias("_given")).agg(F.sum("weight").cast("double").alias("weight"))
        size = size.join(given, size["_source"].eqNullSafe(given["_given"]), "left").drop("_given").fillna(0.0, ["weight"])
    size = size.checkpoint()
    total = size.agg(F.sum("weight").alias("_weights"), F.sum("bytes").alias("_bytes"))
    share = F.when(F.col("_weights") > 0, F.col("weight") / F.col("_weights")).otherwise(0.0)
    return size.join(F.broadcast(total)).select(
        "_source", "bytes", share.alias("weight"), (share * epochs * F.col("_bytes") / F.col("bytes")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    power: float = 0.5,
    epochs: float = 1.0,
    seed: int = 17,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    copy: str | None = None,
) -> DataFrame:
    """The columns of ``docs``, each row as often as its draw says, in random
    order. ``copy`` names an added column that numbers a row's copies from 0 and
    replaces one of that name.

    Rates are those of ``source_rates``. Rows with a null id or text are drawn
    like others; rows that repeat id and text get the same count each. The
    input's columns may have any names."""
    rates = source_rates(docs, weights, power, text, source, epochs)
    steps = bounded_broadcast(rates.select(F.col("_source").alias("of"), poisson_steps(F.col("rate")).alias("steps")))
    # The row is one column, so that its names meet none of those used here.
    who = [F.col(id), F.octet_length(text)]
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _uniform(F.lit(seed), *who).alias("draw"), F.xxhash64(F.lit(seed + 1), *who).alias("who"))
    drawn = rows.join(steps, F.col("source").eqNullSafe(F.col("of")), "left")
    count = F.size(F.filter("steps", lambda s: s <= F.col("draw")))
    copies = drawn.where(count > 0).select("row", "who", F.explode(F.sequence(F.lit(0), count - 1)).alias("copy"))
    dealt = copies.withColumn("place", F.xxhash64("who", "copy")).repartition("place").sortWithinPartitions("place")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c != copy]
    return dealt.select(*own, *([F.col("copy").alias(copy)] if copy else []))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that a source weighs the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), copy="copy")
