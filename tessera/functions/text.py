"""String, array and numeric column functions for text records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex whitespace class: space, tab, LF, VT, FF and CR.
WHITESPACE = r"\s+"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(c: Column | str) -> Column:
    """Split at every run of whitespace. A leading run yields an empty first
    field; trailing whitespace yields no field; an empty string gives ['']."""
    return F.split(F.regexp_replace(_col(c), r"\s+\z", ""), WHITESPACE)


def array_item(arr: Column | str, index: int) -> Column:
    """Zero-based array access that gives null past the end, also in ANSI mode."""
    return F.get(_col(arr), index)


def lenient_integral(c: Column | str, type_name: str) -> Column:
    """Read text as a plain decimal number rounded half away from zero, then
    narrow it to ``type_name`` ('int' or 'bigint'). Anything that is not such a
    number, or does not fit the type, becomes null instead of failing."""
    c = _col(c)
    as_decimal = c.try_cast("decimal(38,0)")
    return F.when(c.rlike(PLAIN_DECIMAL), as_decimal.try_cast(type_name))


def lenient_double(c: Column | str) -> Column:
    """Text or number to double; non-numeric text becomes null."""
    return _col(c).try_cast("double")


def lenient_multiply(c: Column | str, other: Column | str | float | int) -> Column:
    """Multiply a numeric column by a value that may be non-numeric text,
    giving null where the operand is not a number."""
    operand = F.lit(other) if not isinstance(other, Column) else other
    return _col(c) * operand.try_cast("double")


def contains_literal(c: Column | str, needle: str) -> Column:
    """Case-sensitive literal substring test (no regex)."""
    return _col(c).contains(needle)


def namespace_of(page: Column | str) -> Column:
    """Text before the first ':' of a page name, or '' when it has none."""
    page = _col(page)
    return F.when(F.instr(page, ":") > 0, F.substring_index(page, ":", 1)).otherwise(
        F.lit("")
    )
