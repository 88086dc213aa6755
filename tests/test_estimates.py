"""Test sketches, sampling and iterative statistics against brute-force references."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction

import pytest

from tests.builders import NAN, make_daily_batch, make_df, make_payment
from tests.support import assert_same_rows, collect_sorted_rows
from tillroll.models.tiers import amount_tiers
from tillroll.operators.outliers import adaptive_thresholds
from tillroll.operators.sampling import stratified_sample
from tillroll.queries import reports
from tillroll.sources.inputs import raw_transactions


def is_number(amount) -> bool:
    return amount is not None and not math.isnan(amount)


@pytest.mark.parametrize("tables", ["large_shop_dir", "awkward_dir"])
def test_approx_active_users_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users_by_day = defaultdict(set)
    for ds, user in (
        raw_transactions(spark, data_dir).select("ds", "user_id").distinct().collect()
    ):
        users_by_day[ds] |= {user} - {None}
    estimates = collect_sorted_rows(reports.approx_active_users(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(users_by_day)
    for ds, *approx_counts in estimates:
        for estimate, days in zip(approx_counts, (1, 7, 9999)):
            window_users = [
                users
                for day, users in users_by_day.items()
                if ds - timedelta(days) < day <= ds
            ]
            exact = len(set().union(*window_users))
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@pytest.mark.parametrize("tables", ["large_shop_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    amounts_by_day = defaultdict(list)
    for ds, amount in (
        raw_transactions(spark, data_dir).select("ds", "montant").collect()
    ):
        if is_number(amount):
            amounts_by_day[ds].append(amount)
            amounts_by_day[None].append(amount)
    estimates = collect_sorted_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        ds: len(amounts) for ds, amounts in amounts_by_day.items()
    }
    for ds, count, *quantiles in estimates:
        sorted_amounts = sorted(amounts_by_day[ds])
        assert quantiles == sorted(quantiles)
        for estimate, probability in zip(quantiles, (0.5, 0.8, 0.95, 0.99)):
            lower_rank = bisect_left(sorted_amounts, estimate)
            upper_rank = bisect_right(sorted_amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count + 1
                and upper_rank >= (probability - 0.005) * count - 1
            )


def test_stratified_sample_draws_up_to_twenty_input_rows_per_stratum(
    spark, awkward_dir
):
    df = raw_transactions(spark, awkward_dir)
    population = collect_sorted_rows(df)
    stratum_sizes = Counter(
        (row[0], is_number(row[3]) and row[3] > 300) for row in population
    )
    sample = collect_sorted_rows(stratified_sample(df))

    assert Counter((row[0], row[7]) for row in sample) == {
        s: min(n, 20) for s, n in stratum_sizes.items()
    }
    assert all(row[8] == stratum_sizes[row[0], row[7]] for row in sample)
    assert sum(row[9] for row in sample) == pytest.approx(len(population))
    assert Counter(repr(row[:7]) for row in sample) <= Counter(map(repr, population))
    assert_same_rows(collect_sorted_rows(stratified_sample(df.repartition(5))), sample)
    assert repr(collect_sorted_rows(stratified_sample(df, seed=1))) != repr(sample)


def test_duplicate_rows_have_equal_sampling_probability(spark):
    rows = []
    for day in range(1, 101):
        rows += make_daily_batch(day, 1, user_id=17) * 60 + make_daily_batch(day, 140)
    sample_df = stratified_sample(make_df(spark, rows))
    duplicate_counts = dict(
        collect_sorted_rows(sample_df.filter("user_id = 17").groupBy("ds").count())
    ).values()
    assert sum(duplicate_counts) == pytest.approx(
        600, abs=4 * math.sqrt(2000 * 0.3 * 0.7)
    )
    assert max(duplicate_counts) < 15


def reference_sigma_clip(amounts: list[float]) -> tuple:
    """Run iterative sigma clipping using exact arithmetic."""
    inliers, iterations = [Fraction(str(amount)) for amount in amounts], 0
    while True:
        mean = sum(inliers) / len(inliers)
        variance = sum((x - mean) ** 2 for x in inliers) / len(inliers)
        next_inliers = [
            x for x in inliers if x <= mean or (x - mean) ** 2 <= 9 * variance
        ]
        if len(next_inliers) == len(inliers) or iterations == 10:
            threshold = mean + 3 * math.sqrt(variance)
            return (
                iterations,
                len(inliers),
                len(amounts) - len(inliers),
                float(mean),
                threshold,
            )
        inliers, iterations = next_inliers, iterations + 1


def test_adaptive_thresholds_match_reference_sigma_clipping(spark, shop_dir):
    rng = random.Random(4)
    amounts_by_user = defaultdict(list)
    for user, amount in (
        raw_transactions(spark, shop_dir).select("user_id", "montant").collect()
    ):
        amounts_by_user[user].append(amount)
    edge_cases = [
        [19.99] * 25,
        [0.1] * 10 + [0.3] * 5 + [0.1 + 0.2] * 5,
        [0.1] * 18 + [0.7] * 2,
        [499.98] * 27 + [499.99] * 3,
        [10.0] * 19 + [10.01],
        [10.0] * 19 + [0.0, -5.0, NAN, None],
        [1.0] * 20 + [5.0**power for power in range(1, 15)],
        [round(rng.paretovariate(1), 2) for _ in range(500)],
    ]
    amounts_by_user.update(enumerate(edge_cases, start=10**6))
    rows = [
        make_payment(user_id=user, montant=x)
        for user, amounts in amounts_by_user.items()
        for x in amounts
    ]
    valid_by_user = {
        user: [x for x in amounts if (x or 0) > 0]
        for user, amounts in amounts_by_user.items()
    }
    valid_by_user.pop(None, None)
    expected = [
        (user, *reference_sigma_clip(amounts))
        for user, amounts in valid_by_user.items()
        if len(amounts) >= 20
    ]
    assert {0, 1, 10} <= {row[1] for row in expected}
    assert_same_rows(
        collect_sorted_rows(adaptive_thresholds(make_df(spark, rows))), expected
    )


def reference_kmeans(amounts: list, max_passes: int) -> list[tuple]:
    """Run one-dimensional k-means using exact arithmetic."""
    points = [
        Fraction(str(amount))
        for amount in amounts
        if is_number(amount) and 10 <= amount <= 500
    ]
    centroids, tiers = [Fraction(155), Fraction(350), Fraction(450)], None
    for _ in range(max_passes):
        previous_tiers, tiers = tiers, [[], [], []]
        for point in points:
            distances = [abs(point - centroid) for centroid in centroids]
            tiers[distances.index(min(distances))].append(point)
        centroids = [
            sum(tier) / len(tier) if tier else centroid
            for tier, centroid in zip(tiers, centroids)
        ]
        if tiers == previous_tiers:
            break
    bounds = [
        (float(min(tier)), float(max(tier))) if tier else (None, None) for tier in tiers
    ]
    return [(n + 1, float(centroids[n]), len(tiers[n]), *bounds[n]) for n in range(3)]


def make_skewed_prices(count: int) -> list[float]:
    rng = random.Random(6)
    return [round(10 + 490 * rng.random() ** 3, 2) for _ in range(count)]


@pytest.mark.parametrize(
    ("amounts", "max_passes"),
    [
        ([252.5, 400.0, 9.99, 500.01, NAN, None], 50),
        ([10.0, 252.5, 252.500001, 500.0, 500.0], 1),
        (make_skewed_prices(800), 50),
        (make_skewed_prices(800), 3),
    ],
    ids=["ties", "millionths", "converging", "cut short"],
)
def test_amount_tiers_match_reference_kmeans(spark, amounts, max_passes):
    df = make_df(spark, [make_payment(montant=amount) for amount in amounts])
    assert collect_sorted_rows(
        amount_tiers(df, max_passes=max_passes)
    ) == reference_kmeans(amounts, max_passes)
