"""Data profiling for daily batches: column statistics and drift in the amount distribution."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from tillroll.functions.money import amount_or_null
from tillroll.operators.days import date_window
from tillroll.schema import FIELDS

DRIFT_BIN_EDGES = range(50, 500, 50)


def _to_typed_cell(field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, so all columns unpivot into one table."""
    value = F.col(field.name)
    if isinstance(field.dataType, IntegralType):
        value_by_type = {"long": value}
    elif isinstance(field.dataType, FractionalType):
        value_by_type = {"double": F.nanvl(value, F.lit(None))}
    else:
        value_by_type = {"string": value}
    typed_values = [
        value_by_type.get(dtype, F.lit(None)).cast(dtype).alias(f"as_{dtype}")
        for dtype in ("long", "double", "string")
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *typed_values)


def column_profile(
    transactions: DataFrame, columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Profile each column per day: missing count, exact distinct count, top frequency and range.

    The first shuffle is by value, which spreads a large day across tasks and pre-aggregates
    frequent values.
    """
    cells = F.array(*[_to_typed_cell(transactions.schema[name]) for name in columns])
    unpivoted = transactions.select("ds", F.inline(cells))
    frequencies = unpivoted.groupBy(unpivoted.columns).count()
    numeric_value = F.coalesce(F.col("as_long").cast("double"), "as_double")
    has_value = numeric_value.isNotNull() | F.col("as_string").isNotNull()
    return frequencies.groupBy("ds", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("missing_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, F.col("count")).otherwise(0)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(F.char_length("as_string")).alias("max_length"),
    )


def amount_drift(
    transactions: DataFrame,
    bin_edges: Sequence[float] = DRIFT_BIN_EDGES,
    baseline_days: int = 7,
) -> DataFrame:
    """Compute the population stability index (PSI) of daily amounts against a trailing baseline.

    Bins include their upper edge. Add-one smoothing ensures that no bin has a share of 0.
    """
    bins = range(len(bin_edges) + 1)
    bin_index = reduce(
        add, [(amount_or_null() > edge).cast("int") for edge in bin_edges]
    )
    daily = (
        transactions.select("ds", bin_index.alias("bin"))
        .groupBy("ds")
        .agg(*[F.count_if(F.col("bin") == i).alias(f"bin_{i}") for i in bins])
    )
    baseline_window = date_window().rangeBetween(-baseline_days, -1)
    current = [F.col(f"bin_{i}") for i in bins]
    baseline = [
        F.coalesce(F.sum(count).over(baseline_window), F.lit(0)) for count in current
    ]
    histograms = daily.select(
        "ds",
        reduce(add, current).alias("amount_count"),
        reduce(add, baseline).alias("baseline_count"),
        F.array(*current).alias("today"),
        F.array(*baseline).alias("baseline"),
    )

    def psi_term(count: Column, baseline_count: Column) -> Column:
        share = (count + 1) / (F.col("amount_count") + len(bins))
        baseline_share = (baseline_count + 1) / (F.col("baseline_count") + len(bins))
        return (share - baseline_share) * F.log(share / baseline_share)

    psi = F.aggregate(
        F.zip_with("today", "baseline", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    is_comparable = (F.col("amount_count") > 0) & (F.col("baseline_count") > 0)
    return histograms.withColumn("psi", F.when(is_comparable, psi)).drop(
        "today", "baseline"
    )
