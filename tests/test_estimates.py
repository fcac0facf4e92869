"""Test that approximate and iterative results are within their error bounds of exact results."""

import math

import numpy as np
import pandas as pd
import pytest

from adcadence.catalog import JOBS
from adcadence.operators.sketches import find_frequent_values, rolling_approx_distinct
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(estimates, quantiles, sorted_values):
    count = len(sorted_values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles):
        min_rank = max(math.floor((quantile - 0.01) * count), 1)
        max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
        assert (
            sorted_values[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    exact = fetch_sql_rows(data_dir, "exact_active_users")
    estimated = collect_sorted_rows(JOBS["approx_active_users"](spark, data_dir))
    for (day, *estimates), (exact_day, *counts) in zip(estimated, exact, strict=True):
        assert day == exact_day and estimates == pytest.approx(counts, rel=0.05, abs=2)


@pytest.mark.parametrize(
    "job, statement, percentiles",
    [
        ("approx_cpc_quantiles", "exact_cpc_values", [10, 50, 90, 99]),
        (
            "approx_challenge_to_play_delay",
            "exact_challenge_to_play_delays",
            [25, 50, 75, 95],
        ),
    ],
)
def test_percentile_rank_error_is_within_one_percent(
    spark, data_dir, job, statement, percentiles
):
    estimated = collect_sorted_rows(JOBS[job](spark, data_dir))
    for row, (*group, values) in zip(
        estimated, fetch_sql_rows(data_dir, statement), strict=True
    ):
        assert list(row[:3]) == group
        if values:
            assert_near_quantiles(
                row[3:], [percentile / 100 for percentile in percentiles], values
            )
        else:
            assert row[3:] == (None,) * 4


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts = fetch_sql_rows(data_dir, "exact_play_counts")
    error_bound = sum(plays for kind, *_, plays in counts if kind == "user") / 1000
    exact = {row[:3]: row[3] for row in counts if row[1:3] != (None, None)}
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(JOBS["approx_heavy_hitters"](spark, data_dir))
    }
    required = {item for item, plays in exact.items() if plays >= 2 * error_bound}
    allowed = {item for item, plays in exact.items() if plays >= error_bound}
    assert required <= set(estimated) <= allowed
    assert all(
        abs(plays - exact[item]) <= error_bound for item, plays in estimated.items()
    )


def test_sketches_are_accurate_beyond_exact_mode_capacity(spark):
    df = spark.range(1_000_000).selectExpr(
        "DATE '2024-01-01' + int(id % 2) AS day",
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS value",
    )
    assert collect_sorted_rows(find_frequent_values(df, "value", 0.002)) == [
        (-1, pytest.approx(2000, abs=200))
    ]
    distinct_counts = [
        count
        for _, count in collect_sorted_rows(
            rolling_approx_distinct(df, "day", "value", {"both": 2})
        )
    ]
    assert distinct_counts == pytest.approx([498_000, 997_000], rel=0.03)


def test_song_page_rank_matches_power_iteration(spark, data_dir):
    steps = fetch_sql_rows(data_dir, "song_moves")
    songs = pd.Index(sorted({song for song, _ in steps}))
    edges = [step for step in steps if step[1] is not None]
    targets, sources = (
        songs.get_indexer([edge[endpoint] for edge in edges]) for endpoint in (0, 1)
    )
    in_degree, out_degree = (
        np.bincount(nodes, minlength=len(songs)) for nodes in (targets, sources)
    )
    scores = np.zeros(len(songs))
    for _ in range(300):
        scores = np.bincount(
            targets, 0.85 * scores[sources] / out_degree[sources], len(songs)
        )
        scores = scores + (1 - scores.sum()) / max(len(songs), 1)

    ranked = collect_sorted_rows(JOBS["song_flow_rank"](spark, data_dir))
    assert [row[:3] for row in ranked] == list(zip(songs, in_degree, out_degree))
    assert [row[3] for row in ranked] == pytest.approx(list(scores), rel=1e-6)
