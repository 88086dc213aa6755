"""Normalise and repair common producer errors, and record which fixes were applied."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.money import amount_or_null
from tillroll.functions.payloads import (
    JSON_SPACE,
    parse_variant,
    parse_record,
    parse_records,
)
from tillroll.functions.predicates import has_amount
from tillroll.functions.times import parse_iso_timestamp
from tillroll.operators.enrich import with_event_time
from tillroll.operators.messages import decode_messages, payload_text
from tillroll.operators.metrics import METHOD
from tillroll.operators.versions import ID
from tillroll.schema import (
    FIELDS,
    MESSAGE_SCHEMA,
    PAYMENT_METHODS,
    STATUSES,
    TRANSACTION_SCHEMA,
    build_schema,
)

# Recognised formats for ids, non-ISO timestamps and quoted numbers.
UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
DAY_FIRST_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
QUOTED_NUMBER_PATTERNS = {
    "user_id": r"\A-?\d+\z",
    "montant": r"\A-?\d+(?:[.,]\d\d?)?\z",
}

DUAL_CASE_SCHEMA = build_schema(
    *TRANSACTION_SCHEMA,
    **{field.name.upper(): field.dataType for field in TRANSACTION_SCHEMA},
)

# Spark's JSON parsing is case-sensitive but field resolution is not, so upper-case fields get a prefix.
DISAMBIGUATED_SCHEMA = build_schema(
    *TRANSACTION_SCHEMA,
    **{f"upper_{field.name}": field.dataType for field in TRANSACTION_SCHEMA},
)


def standardise(transactions: DataFrame) -> DataFrame:
    """Normalise ids, methods and statuses to their canonical form, and add a typed ``event_time``.

    NaN amounts become null. Day-first timestamps and epoch milliseconds are also parsed. ``changes``
    lists the modified fields. Unrecognised values are left unchanged, and a second pass finds
    nothing more to normalise.
    """
    raw_timestamp = F.col("event_timestamp")
    fallback_time = F.coalesce(
        parse_iso_timestamp(
            F.regexp_replace(raw_timestamp, DAY_FIRST_TIME_PATTERN, "$3-$2-$1T$4:00")
        ),
        F.when(
            raw_timestamp.rlike(EPOCH_MILLIS_PATTERN),
            F.timestamp_millis(raw_timestamp.cast("long")),
        ),
    )
    rules = {
        "ID": (
            ID,
            F.when(F.col(ID).rlike(UUID_PATTERN), F.lower(ID)).otherwise(F.col(ID)),
        ),
        "AMOUNT": ("montant", amount_or_null()),
        "METHOD": (METHOD, _normalise_spelling(METHOD, PAYMENT_METHODS)),
        "STATUS": ("statut", _normalise_spelling("statut", STATUSES)),
        "TIME": ("event_time", F.coalesce("event_time", fallback_time)),
    }
    change_flags = {
        label: ~normalised.eqNullSafe(F.col(name))
        for label, (name, normalised) in rules.items()
    }
    columns = dict(rules.values()) | {"changes": _concat_matching_labels(change_flags)}
    return with_event_time(transactions).withColumns(columns)


def _normalise_spelling(column: str, canonical_values: Sequence[str]) -> Column:
    """Return the matching canonical value, or the original value if there is no match.

    Matching ignores ASCII case and surrounding spaces, and treats non-breaking spaces as spaces.
    """
    value = F.col(column)
    cleaned = F.replace(value, F.lit("\xa0"), F.lit(" "))
    lenient_matches = [
        F.when(cleaned.rlike(rf"(?i)\A *\Q{canonical}\E *\z"), canonical)
        for canonical in canonical_values
    ]
    return F.coalesce(
        F.when(value.isin(*canonical_values), value), *lenient_matches, value
    )


def _concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated labels whose conditions are true, or null if there are none."""
    matching_labels = [
        F.when(condition, label) for label, condition in conditions.items()
    ]
    return F.nullif(F.concat_ws(",", *matching_labels), F.lit(""))


def is_complete() -> Column:
    return reduce(and_, [F.col(name).isNotNull() for name in FIELDS], has_amount())


def repair_dead_letters(messages: DataFrame) -> DataFrame:
    """Return incomplete messages with repaired fields, the ``repairs`` applied and a ``recovered`` flag.

    UNWRAP extracts the object from a single-element array, RENAME reads a missing field from its
    upper-case name, and UNQUOTE parses a user id or amount that was sent as a string.
    """
    dead_letters = (
        decode_messages(messages, keep=MESSAGE_SCHEMA.names)
        .filter(~is_complete())
        .select(MESSAGE_SCHEMA.names)
    )
    payload = payload_text()
    inner_object = F.regexp_extract(
        payload, rf"(?s)\A{JSON_SPACE}\[{JSON_SPACE}(\{{.*\}})", 1
    )
    is_wrapped = (inner_object != "") & (
        F.array_size(parse_records(payload, build_schema(any=StringType()))) == 1
    )
    body = F.when(is_wrapped, inner_object).otherwise(payload)
    # Generators (explode, inline) stop Spark from re-evaluating each step at every reference.
    unwrapped = dead_letters.withColumn("body", F.explode(F.array(body)))
    parsed_body = F.struct(
        parse_record(F.col("body"), DUAL_CASE_SCHEMA).alias("typed"),
        parse_variant(F.col("body")).alias("json"),
    )

    fields, rename_flags, unquoted_values = {}, [], []
    for field in TRANSACTION_SCHEMA:
        lower_variant, upper_variant = (
            _json_value(name) for name in (field.name, field.name.upper())
        )
        rename_flags.append(lower_variant.isNull() & upper_variant.isNotNull())
        typed = F.col("typed")
        value = F.when(lower_variant.isNull(), typed[f"upper_{field.name}"]).otherwise(
            typed[field.name]
        )
        if pattern := QUOTED_NUMBER_PATTERNS.get(field.name):
            unquoted_values.append(
                _extract_quoted_number(
                    F.coalesce(lower_variant, upper_variant), pattern
                ).try_cast(field.dataType)
            )
            value = F.coalesce(value, unquoted_values[-1])
        fields[field.name] = F.coalesce(typed[field.name], value)
    repairs = {
        "UNWRAP": F.col("body") != payload,
        "RENAME": reduce(or_, rename_flags),
        "UNQUOTE": F.coalesce(*unquoted_values).isNotNull(),
    }
    parsed = unwrapped.select("*", F.inline(F.array(parsed_body)))
    parsed = parsed.withColumn("typed", F.col("typed").cast(DISAMBIGUATED_SCHEMA))
    repaired = parsed.withColumns(
        fields | {"repairs": _concat_matching_labels(repairs)}
    )
    return repaired.select(
        *MESSAGE_SCHEMA.names, *FIELDS, "repairs", is_complete().alias("recovered")
    )


def _json_value(name: str) -> Column:
    """Return a top-level field as a variant. A missing key gives SQL null, but a JSON null does not."""
    return F.try_variant_get("json", f"$.{name}", "variant")


def _extract_quoted_number(value: Column, pattern: str) -> Column:
    """Extract a JSON string that matches the pattern, replacing a decimal comma with a point."""
    text = value.try_cast("string")
    is_quoted = (F.schema_of_variant(value) == "STRING") & text.rlike(pattern)
    return F.when(is_quoted, F.replace(text, F.lit(","), F.lit(".")))
