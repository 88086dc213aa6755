import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.test_execution import get_query_plan
from tillroll.llm import fuzzy_lines


@pytest.fixture
def assert_built_in(monkeypatch):
    """Return an assertion that the final and staged query plans have no Python UDFs or cross joins."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    def check_plans(result_df):
        for plan in [*plans, get_query_plan(result_df)]:
            assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return check_plans


@pytest.fixture
def joined_pairs(spark, monkeypatch):
    """Record how many candidate pairs the bucket self-join produces, including duplicates."""
    pair_counts = []
    dataframe_cls = type(spark.range(0))
    original_distinct = dataframe_cls.distinct
    original_open_pairs = fuzzy_lines._open_pairs

    def distinct_spy(df):
        if df.columns == ["node", "parent"]:
            pair_counts.append(df.count())
        return original_distinct(df)

    def open_pairs_spy(*args):
        with monkeypatch.context() as patch:
            patch.setattr(dataframe_cls, "distinct", distinct_spy)
            return original_open_pairs(*args)

    monkeypatch.setattr(fuzzy_lines, "_open_pairs", open_pairs_spy)
    return pair_counts
