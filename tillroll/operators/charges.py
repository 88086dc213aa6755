"""Detection of purchases charged more than once under different transaction ids."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.predicates import has_amount, is_success
from tillroll.functions.times import (
    MINUTE,
    duration_to_micros,
    micros_between,
    period_number,
)
from tillroll.operators.components import connected_components
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import filter_with_event_time
from tillroll.operators.retries import PURCHASE_KEYS
from tillroll.operators.sessions import assign_chain_ids
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.operators.versions import ID, filter_with_id
from tillroll.session import checkpoint, stage

BURST_KEYS = [*PURCHASE_KEYS, "chain"]
PERIOD_KEYS = [*PURCHASE_KEYS, "period"]


def duplicate_charge_groups(
    transactions: DataFrame, max_gap: timedelta = MINUTE
) -> DataFrame:
    """Group ids of successful charges with the same user and amount at most ``max_gap`` apart.

    To avoid a pairwise self-join, charges are sessionised into bursts and each id is linked to
    its burst's minimum id. Connected components then merge the bursts that share an id.
    """
    members = checkpoint(_burst_members(transactions, max_gap))
    min_ids = members.groupBy(BURST_KEYS).agg(F.min(ID).alias("parent"))
    edges = salted_join(members, min_ids, BURST_KEYS).select(
        F.col(ID).alias("node"), "parent"
    )
    components = connected_components(edges.filter(F.col("node") != F.col("parent")))
    group_sizes = components.groupBy("component").agg(F.count("*").alias("group_size"))
    return salted_join(components, group_sizes, ["component"]).select(
        F.col("node").alias(ID), F.col("component").alias("group_id"), "group_size"
    )


def _burst_members(transactions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return the distinct transaction ids in each burst of two or more charges.

    Matching charges in one period of length ``max_gap`` are all linked, so only periods are sorted.
    """
    successful = filter_with_event_time(
        filter_with_id(filter_with_user_id(transactions)).filter(
            is_success() & has_amount()
        )
    )
    charges = stage(successful.select(*PURCHASE_KEYS, ID, "event_time"))
    charges = charges.withColumn("period", period_number("event_time", max_gap))
    periods = charges.groupBy(PERIOD_KEYS).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("charges"),
    )
    purchase_window = Window.partitionBy(*PURCHASE_KEYS).orderBy("session_start")
    nearest_gap_micros = F.least(
        micros_between(F.lag("session_end").over(purchase_window), "session_start"),
        micros_between("session_end", F.lead("session_start").over(purchase_window)),
    )
    in_burst = (F.col("charges") > 1) | (
        nearest_gap_micros <= duration_to_micros(max_gap)
    )
    burst_periods = periods.withColumn("in_burst", in_burst).filter("in_burst")
    bursts = stage(
        assign_chain_ids(burst_periods, PURCHASE_KEYS, max_gap).select(
            *PERIOD_KEYS, "chain", "charges"
        )
    )
    is_hot_key = is_hot_key_by_count(bursts, PERIOD_KEYS, "charges")
    return (
        salted_join(charges, bursts, PERIOD_KEYS, busy=is_hot_key)
        .select(*BURST_KEYS, ID)
        .distinct()
    )
