"""Tests that skew handling for hot keys and large groups does not change results."""

import random
from math import ceil

import pytest
from pyspark.sql import functions as F

from tests.builders import time_from_noon, june_date, make_df, make_payment
from tests.datasets import write_tables
from tests.support import assert_matches_sql, collect_sorted_rows
from tillroll.operators.components import connected_components
from tillroll.operators.percentiles import daily_percentiles
from tillroll.operators.skew import is_busy, salted_join
from tillroll.operators.streaks import failure_streaks
from tillroll.operators.topic_audit import offset_gaps
from tillroll.operators.velocity import payment_velocity
from tillroll.operators.versions import transaction_history
from tillroll.queries import landed, risk, topic
from tillroll.session import overridden
from tillroll.sources.inputs import landed_transactions, topic_messages

TIMELINE_QUERIES = [
    (payment_velocity, risk.PAYMENT_VELOCITY_SQL),
    (failure_streaks, risk.FAILURE_STREAKS_SQL),
    (transaction_history, landed.TRANSACTION_HISTORY_SQL),
]


@pytest.fixture(scope="module")
def long_runs_dir(tmp_path_factory):
    """Write rows for one user and ID with occasional status changes across many time buckets."""
    rng = random.Random(5)
    minutes = 0
    is_failing = False
    rows = []
    for _ in range(600):
        minutes += rng.choice([0, 1, 1, 2, 10, 45])
        is_failing ^= rng.random() < 0.2
        status = "FAILED" if is_failing else "SUCCESS"
        rows.append(
            make_payment(
                time_from_noon(minutes=minutes), id_transaction="", statut=status
            )
        )
    return write_tables(
        tmp_path_factory.mktemp("long-runs"), {"landed_transactions": rows}
    )


@pytest.mark.parametrize(
    ("operator", "statement"), TIMELINE_QUERIES, ids=["bursts", "streaks", "history"]
)
@pytest.mark.parametrize("tables", ["awkward_dir", "long_runs_dir"])
def test_time_bucketed_results_match_reference_sql(
    spark, request, tables, operator, statement
):
    data_dir = request.getfixturevalue(tables)
    result_df = operator(landed_transactions(spark, data_dir), busy_rows=2)
    assert_matches_sql(result_df, statement, data_dir)


@pytest.mark.parametrize("block_size", [1, 7])
def test_offset_gaps_are_detected_across_blocks(spark, awkward_dir, block_size):
    gaps_df = offset_gaps(topic_messages(spark, awkward_dir), block_size)
    assert_matches_sql(gaps_df, topic.TOPIC_OFFSET_GAPS_SQL, awkward_dir)


def test_hot_keys_are_detected_by_sampling(spark):
    row_id = F.col("id")
    user_id = F.when(row_id % 3 == 0, 17).when(row_id % 3 == 1, row_id + 100)
    df = spark.range(600_000).select(user_id.alias("user_id"))
    assert collect_sorted_rows(df.filter(is_busy(df, ["user_id"])).distinct()) == [
        (None,),
        (17,),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(
        spark,
        [make_payment(user_id=user_id) for user_id in [17] * 50 + [None] * 20 + [1, 2]],
    )
    df = df.repartition(4)
    lookup_df = spark.createDataFrame(
        [(17, "busy"), (1, "quiet")], "user_id long, kind string"
    )
    joined_df = salted_join(
        df, lookup_df, ["user_id"], how, is_busy(df, ["user_id"], 10)
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "user_id", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(1200, numPartitions=12).select(
        (F.col("id") * 0).alias("user_id")
    )
    lookup_df = spark.range(1).toDF("user_id").hint("merge")
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "100",
    }
    with overridden(spark, shuffle_conf):
        joined_df = salted_join(
            duplicates_df,
            lookup_df,
            ["user_id"],
            busy=is_busy(duplicates_df, ["user_id"], 50),
        )
        rows_per_partition = dict(
            collect_sorted_rows(joined_df.groupBy(F.spark_partition_id()).count())
        )
    assert sum(rows_per_partition.values()) == 1200
    assert max(rows_per_partition.values()) <= 300


def test_percentiles_stay_exact_over_multiple_refinement_passes(spark):
    rng = random.Random(1)
    values_by_date = {
        june_date(1): [10**15 + rng.randrange(10**9) for _ in range(700)],
        june_date(2): [rng.choice([-(10**17), -1, 0, 5, 5, 5]) for _ in range(100)],
        june_date(3): [42],
    }
    df = spark.createDataFrame(
        [(ds, value) for ds, values in values_by_date.items() for value in values],
        "ds date, delay long",
    )
    assert collect_sorted_rows(
        daily_percentiles(df, "ds", "delay", [1, 50, 99, 100], max_cells=8)
    ) == [
        (ds, percentile, sorted(values)[ceil(percentile * len(values) / 100) - 1])
        for ds, values in values_by_date.items()
        for percentile in (1, 50, 99, 100)
    ]


@pytest.mark.parametrize("busy_edges", [10**6, 5])
def test_connected_components_handles_long_chains(spark, busy_edges):
    shuffled_nodes = random.Random(2).sample(range(200), 200)
    components = [shuffled_nodes, list(range(200, 330)), [400, 401]]
    edges = [
        sorted(pair, reverse=True)
        for component in components
        for pair in zip(component, component[1:])
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "node int, parent int"), busy_edges
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, min(component)) for component in components for node in component
    )
