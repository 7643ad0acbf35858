"""JSON decoding with declared schemas.

Two modes are used throughout:

* lenient (``PERMISSIVE`` with partial results): a field whose value does not
  fit its type becomes null and the rest of the record is kept; text that is
  not JSON becomes a null record;
* strict (``FAILFAST``): any malformed text or mistyped field fails the task,
  and with it the job.

Documents and messages may hold one object or an array of objects, so they are
always decoded as ``array<struct>``: Spark wraps a lone object in a one-element
array. Single quotes and NaN-style tokens are not JSON and are rejected.

Validation decodes a document with all fields as text, which any value fits, and
compares that with the declared types: a value that is there as text but not as
a number has the wrong type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
LENIENT = {**STANDARD_JSON, "mode": "PERMISSIVE"}
STRICT = {**STANDARD_JSON, "mode": "FAILFAST"}

# One vote: voter id (cpf), gender (genero), age (idade) and party code (sigla).
VOTE_SCHEMA = T.StructType(
    [
        T.StructField("cpf", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("idade", T.IntegerType()),
        T.StructField("sigla", T.StringType()),
    ]
)

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

PERSON_WITH_ADDRESS_SCHEMA = T.StructType(
    PERSON_SCHEMA.fields + [T.StructField("address", ADDRESS_SCHEMA)]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json_value(text: Column | str) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.
    JSON parsers stop after the first value, so the text must be the only
    element of an array and the only value of an object that are put around it;
    a stray bracket can close one of them early, but not both."""
    text = _col(text)
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1
    return F.coalesce(in_array & in_object, F.lit(False))


def parse_records(text: Column | str, schema: T.StructType, strict: bool) -> Column:
    """Decode text holding one object or an array of objects into
    ``array<schema>``. Lenient mode gives null for text that is not JSON;
    strict mode fails the task on it, including text after the value."""
    text = _col(text)
    parsed = F.from_json(text, T.ArrayType(schema), STRICT if strict else LENIENT)
    if not strict:
        return parsed
    return F.when(is_single_json_value(text) | text.isNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("malformed JSON (not exactly one JSON value): "), F.substring(text, 1, 200)))
    )


def is_blank(text: Column | str) -> Column:
    """Null, empty or whitespace-only text."""
    text = _col(text)
    return text.isNull() | ~text.rlike(r"\S")


def objects_in(text: Column | str, schema: T.StructType) -> Column:
    """The objects of a document, leniently decoded: a lone object, or those
    elements of an array that are objects. Null for text that is not JSON."""
    text = _col(text)
    all_ = F.from_json(text, T.ArrayType(schema), LENIENT)
    # An element of another kind voids the whole array, which is then read
    # element by element.
    texts = F.filter(F.from_json(text, "array<string>", LENIENT), lambda e: F.json_object_keys(e).isNotNull())
    each = F.transform(texts, lambda e: F.get(F.from_json(e, T.ArrayType(schema), LENIENT), F.lit(0)))
    found = F.when(text.rlike(r"\A\s*\["), F.when(all_.isNull() | F.exists(all_, lambda e: e.isNull()), each).otherwise(all_)).otherwise(all_)
    return F.when(is_single_json_value(text), found)


def text_records(text: Column | str, *fields: str) -> Column:
    """The records of a document with ``fields`` as text. Null unless it is one
    valid JSON value, an object or an array of objects only."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    found = F.from_json(_col(text), T.ArrayType(schema), LENIENT)
    return F.when(is_single_json_value(text) & ~F.exists(found, lambda e: e.isNull()), found)


def integers_ok(text: Column | str, field: str) -> Column:
    """True when ``field`` is, in every record of a document, absent, JSON null
    or a JSON integer that fits in 32 bits; false for text, fractions,
    exponents or larger integers."""
    numbers = F.from_json(_col(text), T.ArrayType(T.StructType([T.StructField(field, T.IntegerType())])), LENIENT)
    pairs = F.arrays_zip(text_records(text, field).alias("as_text"), numbers.alias("as_number"))
    return F.forall(pairs, lambda p: p["as_text"][field].isNull() | p["as_number"][field].isNotNull())
