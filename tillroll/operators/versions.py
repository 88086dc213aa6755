"""Derive the current version and change history of each transaction from an append-only table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import amount_or_null, round_to_cents, exact_sum
from tillroll.functions.times import HOUR, utc_date
from tillroll.operators.messages import decode_messages
from tillroll.operators.skew import HOT_KEY_MIN_ROWS, is_busy, time_slice
from tillroll.schema import FIELDS, SUCCESS, TRANSACTION_SCHEMA, build_schema
from tillroll.session import stage

ID = "id_transaction"
CONTENT_COLUMNS = tuple(name for name in FIELDS if name != ID)
TOPIC_ORDER = ("broker_timestamp", "msg_partition", "msg_offset")


def filter_with_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null id. An empty string counts as a valid id."""
    return df.filter(F.col(ID).isNotNull())


def latest_rows(landed: DataFrame) -> DataFrame:
    """Return the latest landed row for each id, with the id's row count in ``copies``.

    Ties are broken by the greatest content values. Uses an aggregate rather than a window so that
    duplicates of a hot key are reduced map-side, before the shuffle.
    """
    latest = (
        filter_with_id(landed)
        .groupBy(ID)
        .agg(
            F.max(F.struct("processing_timestamp", *CONTENT_COLUMNS)).alias("latest"),
            F.count("*").alias("copies"),
        )
    )
    columns = [f"latest.{name}" for name in (*CONTENT_COLUMNS, "processing_timestamp")]
    return latest.select(ID, *columns, "copies")


def latest_messages(messages: DataFrame) -> DataFrame:
    """Return the six transaction fields of the latest message for each id, by topic order."""
    decoded = filter_with_id(decode_messages(messages, keep=TOPIC_ORDER))
    latest = decoded.groupBy(ID).agg(
        F.max(F.struct(*TOPIC_ORDER, *CONTENT_COLUMNS)).alias("latest")
    )
    return latest.select(ID, *[f"latest.{name}" for name in CONTENT_COLUMNS])


def merge_by_id(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``target`` and label each row with its ``merge_action``.

    Both inputs must have one row per id. An update overwrites all fields, even with nulls.
    """
    before = target.select(ID, F.struct(*CONTENT_COLUMNS).alias("old"))
    after = changes.select(ID, F.struct(*CONTENT_COLUMNS).alias("new"))
    action = (
        F.when(F.col("old").isNull(), "INSERTED")
        .when(F.col("new") != F.col("old"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    merged = before.join(after, ID, "full").withColumn(
        "current", F.coalesce("new", "old")
    )
    return merged.select(ID, "current.*", action.alias("merge_action"))


def transaction_history(
    landed: DataFrame, busy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each transaction's status and amount.

    A placeholder id can account for a large share of the table. To limit skew, versions of hot
    keys are computed in hourly slices and then merged across slice boundaries.
    """
    rows = filter_with_id(landed)
    states = rows.groupBy(ID, F.col("processing_timestamp").alias("valid_from")).agg(
        F.max(F.struct("statut", amount_or_null().alias("montant"))).alias("state")
    )
    slice_window = Window.partitionBy(ID, "slice").orderBy("valid_from")
    versions = (
        states.withColumn(
            "slice", time_slice(is_busy(rows, [ID], busy_rows), "valid_from", HOUR)
        )
        .withColumn(
            "is_repeat", F.col("state").eqNullSafe(F.lag("state").over(slice_window))
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                "position": F.row_number().over(slice_window),
                "valid_to": F.lead("valid_from").over(slice_window),
            }
        )
    )
    joined = versions.join(_slice_boundaries(versions), [ID, "slice"], "left")
    return joined.filter(
        F.col("position") > F.coalesce("carried_over", F.lit(0))
    ).select(
        ID,
        (F.col("position") + F.coalesce("offset", F.lit(0)))
        .cast("int")
        .alias("version_number"),
        "state.*",
        "valid_from",
        F.coalesce("valid_to", "next_change").alias("valid_to"),
    )


def _slice_boundaries(versions: DataFrame) -> DataFrame:
    """Compute the values needed to merge a hot key's versions across time slices.

    ``carried_over`` is 1 if the slice starts in the state that the previous slice ended in,
    ``offset`` converts positions within the slice to version numbers, and ``next_change`` is the
    ``valid_to`` of the slice's last version.
    """
    is_first = F.col("position") == 1
    slices = (
        versions.filter(
            F.col("slice").isNotNull() & (is_first | F.col("valid_to").isNull())
        )
        .groupBy(ID, "slice")
        .agg(
            F.min(F.struct("valid_from", "valid_to", "state")).alias("first"),
            F.max(F.struct("position", "state")).alias("last"),
        )
    )
    asc_window = Window.partitionBy(ID).orderBy("slice")
    desc_window = Window.partitionBy(ID).orderBy(F.desc("slice"))
    is_continuation = F.col("first.state").eqNullSafe(
        F.lag("last.state").over(asc_window)
    )
    slices = slices.withColumn("carried_over", is_continuation.cast("int"))
    cumulative_versions = F.sum(F.col("last.position") - F.col("carried_over")).over(
        asc_window
    )
    first_change = F.when(
        F.col("carried_over") == 1, F.col("first.valid_to")
    ).otherwise(F.col("first.valid_from"))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return slices.select(
        ID,
        "slice",
        "carried_over",
        (cumulative_versions - F.col("last.position")).alias("offset"),
        F.min(first_change).over(later_slices_window).alias("next_change"),
    )


def daily_corrections(
    landed: DataFrame, messages: DataFrame, busy_rows: int = HOT_KEY_MIN_ROWS
) -> DataFrame:
    """Aggregate status and amount corrections, and their revenue impact, by ingestion date.

    Messages use the broker timestamp as their ingestion time. To limit skew, rows of hot keys are
    compared within hourly slices and then across slice boundaries.
    """
    schema = build_schema(
        *[TRANSACTION_SCHEMA[name] for name in (ID, "statut", "montant")]
    )
    decoded = decode_messages(messages, schema, ["broker_timestamp"])
    combined = landed.select(
        F.col("processing_timestamp").alias("at"), *schema.names
    ).union(decoded)
    state = F.max(F.struct("statut", amount_or_null().alias("montant")))
    states = stage(filter_with_id(combined).groupBy(ID, "at").agg(state.alias("new")))

    is_hot_key = is_busy(states, [ID], busy_rows)
    sliced = states.withColumn("slice", time_slice(is_hot_key, "at", HOUR))
    previous_state = F.lag("new").over(Window.partitionBy(ID, "slice").orderBy("at"))
    within_slices = sliced.select(ID, "at", "new", previous_state.alias("old"))
    boundaries = (
        sliced.filter(is_hot_key)
        .groupBy(ID, "slice")
        .agg(
            F.min(F.struct("at", "new")).alias("first"),
            F.max_by("new", "at").alias("last"),
        )
    )
    previous_slice_state = F.lag("last").over(Window.partitionBy(ID).orderBy("slice"))
    transitions = within_slices.union(
        boundaries.select(ID, "first.*", previous_slice_state)
    )

    old, new = F.col("old"), F.col("new")

    def paid_amount(state: Column) -> Column:
        return F.when(state.statut == SUCCESS, state.montant)

    return (
        transitions.filter(old != new)
        .groupBy(utc_date("at").alias("correction_date"))
        .agg(
            F.count("*").alias("corrections"),
            F.count_distinct(ID).alias("corrected_ids"),
            F.count_if(~new.statut.eqNullSafe(old.statut)).alias("status_changes"),
            F.count_if(~new.montant.eqNullSafe(old.montant)).alias("amount_changes"),
            round_to_cents(exact_sum(new.montant) - exact_sum(old.montant)).alias(
                "revenue_change"
            ),
            round_to_cents(
                exact_sum(paid_amount(new)) - exact_sum(paid_amount(old))
            ).alias("paid_change"),
        )
    )
