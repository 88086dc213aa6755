"""Tests that compare each query with its reference SQL."""

import re
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, run_sql
from tillroll.queries.catalogue import all_queries

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
FIXED_ROW_COUNTS = {
    "amount_tiers": 3,
    "approx_amount_quantiles": 1,
    "hourly_volume_forecast": 168,
}

CORE_JOBS = {
    "publish_transactions",
    "stream_ingest",
    "daily_etl",
    "quality_routing",
    "kpi_summary",
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_data(spark, awkward_dir, name):
    assert run_sql(QUERIES[name].sql, awkward_dir)[
        1
    ], "the tables give this query nothing to find"
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_dir), QUERIES[name].sql, awkward_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=() if name in CORE_JOBS else pytest.mark.slow)
        for name in WITH_SQL
    ],
)
def test_query_matches_reference_sql_on_shop_data(spark, shop_dir, name):
    assert_matches_sql(QUERIES[name].run(spark, shop_dir), QUERIES[name].sql, shop_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name].run(spark, empty_dir)
    if name in WITH_SQL:
        assert_matches_sql(result_df, QUERIES[name].sql, empty_dir)
    else:
        assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(name, 0)


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(
        re.findall(r"^\| `(\w+)`", text.partition("\n## ")[2], re.MULTILINE)
    ) == set(QUERIES)
