"""Strict parsing and serialisation of JSON payloads, covering records and arrays of records.

Payloads are standard JSON, except that an unquoted ``NaN`` is accepted as a number. A type mismatch
sets only the affected field to null. Anything other than a single complete object parses to an
all-null record.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

JSON_SPACE = r"[ \t\r\n]*+"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parser also accepts Infinity and +INF as numbers, whether quoted or unquoted.
BARE_INFINITY = rf'\A(?:[^"I]++|{JSON_STRING})*+I'
QUOTED_INFINITE_AMOUNT = r'("montant"\s*:\s*)"[+-]?(?:Infinity|INF)"'
UP_TO_BARE_NAN = rf'\G((?:[^"N]++|{JSON_STRING})*+)NaN(?!\s*:)'


def _normalise_json(text: Column) -> Column:
    """Normalise the rare NaN and infinity tokens that Spark's JSON parser would misinterpret.

    An unquoted infinity is treated as a syntax error, and a quoted one as a missing amount. An
    unquoted NaN is quoted, so it parses as NaN in numeric fields and ``"NaN"`` in string fields.
    """
    without_infinity = F.regexp_replace(text, QUOTED_INFINITE_AMOUNT, '$1""')
    normalised = F.regexp_replace(without_infinity, UP_TO_BARE_NAN, '$1"NaN"')
    has_nan_or_inf = text.contains("N") & (text.contains("NaN") | text.contains("INF"))
    skip_normalisation = ~has_nan_or_inf & ~text.contains("Infinity")
    return F.when(skip_normalisation, text).when(~text.rlike(BARE_INFINITY), normalised)


def _parse(text: Column, schema: DataType) -> Column:
    return F.from_json(_normalise_json(text), schema, {"allowSingleQuotes": "false"})


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, matching top-level fields by exact name."""
    return _parse(text, schema)


def is_json_object(text: Column) -> Column:
    """Check whether the string is a single complete JSON object."""
    return _parse(text, MapType(StringType(), StringType())).isNotNull()


def _parse_array(text: Column, element_type: DataType) -> Column:
    """Parse a string containing exactly one JSON array. Return null for any other input."""
    # Spark ignores trailing text and reads a single object as a one-element array. An envelope
    # object prevents both, and its random sentinel key stops the input from closing it early.
    sentinel = f"end_{uuid.uuid4().hex}"
    envelope_schema = (
        StructType()
        .add("arrays", ArrayType(ArrayType(element_type)))
        .add(sentinel, StringType())
    )
    parsed = _parse(
        F.concat(F.lit('{"arrays":['), text, F.lit(f'],"{sentinel}":""}}')),
        envelope_schema,
    )

    def unwrap_array(envelope: Column) -> Column:
        return F.when(
            envelope[sentinel].isNotNull() & (F.size(envelope.arrays) == 1),
            envelope.arrays[0],
        )

    return F.transform(F.array(parsed), unwrap_array)[0]


def parse_records(text: Column, schema: StructType) -> Column:
    """Parse a JSON array into structs. Return null unless the input is a single complete array."""
    # Parsing with the schema fails for the entire array if any element is not an object. Only then
    # fall back to per-element parsing. Masking string literals distinguishes objects from strings
    # that contain JSON objects.
    per_element_fallback = F.zip_with(
        _parse_array(text, StringType()),
        _parse_array(F.regexp_replace(text, JSON_STRING, '""'), StringType()),
        lambda element, masked: F.when(
            masked.startswith("{"), parse_record(element, schema)
        ),
    )
    return F.coalesce(_parse_array(text, schema), per_element_fallback)


def parse_variant(text: Column) -> Column:
    """Parse any complete JSON value into a variant, or return null if it is malformed.

    NaN is replaced with 0 because variants do not support it.
    """
    without_nan = F.regexp_replace(text, UP_TO_BARE_NAN, "$1 0 ")
    return F.try_parse_json(F.when(text.contains("NaN"), without_nan).otherwise(text))


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, null, object or array."""
    type_names = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    type_names |= {"OBJECT": "object", "ARRAY": "array"}
    lookup = F.create_map(
        *[F.lit(name) for pair in type_names.items() for name in pair]
    )
    outer_type = F.substring_index(F.schema_of_variant(variant), "<", 1)
    return F.coalesce(F.try_element_at(lookup, outer_type), F.lit("number"))


def to_payload(fields: Sequence[Column | str]) -> Column:
    """Serialise the fields as a UTF-8 encoded JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
