"""Typed records and user functions.

``bind_record`` is the DataFrame form of binding rows to a record type: the
required columns are checked by name (case-insensitively, like Spark's
resolver) and by type before anything runs, then ``DataFrame.to`` reorders and
up-casts them.

``row_filter`` and ``row_map`` accept either Column expressions (kept in the
JVM and in whole-stage code generation) or, when logic cannot be expressed
that way, Python functions over pandas batches, run with Arrow through
``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


class RecordBindingError(ValueError):
    """Input columns do not fit the record type."""


def _compatible(source: T.DataType, target: T.DataType) -> bool:
    if isinstance(target, (T.DoubleType, T.FloatType, T.DecimalType, T.LongType, T.IntegerType)):
        return isinstance(source, _NUMERIC) and not (
            isinstance(target, (T.IntegerType, T.LongType)) and isinstance(source, (T.FloatType, T.DoubleType, T.DecimalType))
        )
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        return True
    return type(source) is type(target)


def bind_record(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` as ``schema``: columns found by name, in record order,
    up-cast where safe. Raises ``RecordBindingError`` on a missing column or a
    type that cannot be widened (such as text where a number is required)."""
    fields = {f.name.lower(): f for f in df.schema.fields}
    problems = []
    for want in schema.fields:
        have = fields.get(want.name.lower())
        if have is None:
            problems.append(f"missing column {want.name}")
        elif not _compatible(have.dataType, want.dataType):
            problems.append(
                f"column {want.name} is {have.dataType.simpleString()}, needs {want.dataType.simpleString()}"
            )
    if problems:
        raise RecordBindingError("; ".join(problems))
    return df.to(schema)


def row_filter(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep rows that pass ``predicate``.

    A Column predicate is a plain filter that Catalyst can push down. A
    Python function over a pandas batch, returning a boolean Series, runs in
    Arrow batches; null results count as false."""
    if isinstance(predicate, Column):
        return df.where(predicate)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[predicate(batch).fillna(False).astype(bool)]

    return df.mapInPandas(keep, df.schema)


def row_map(
    df: DataFrame,
    fn: Callable[[DataFrame], list[Column]] | Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Map every record to a new record. A function returning Columns becomes
    a ``select``; a pandas function needs the output ``schema``."""
    if schema is None:
        return df.select(*fn(df))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(apply, schema)
