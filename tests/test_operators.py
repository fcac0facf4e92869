"""Test generic operators against brute-force implementations on small, dense inputs."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adcadence.functions.columns import floor_div
from adcadence.operators.frames import (
    skew_aware_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from adcadence.operators.graphs import connected_components, page_rank
from adcadence.operators.running import with_preceding_aggregates
from adcadence.operators.temporal import asof_join, band_join, band_semi_join
from tests.support import assert_same_rows, collect_sorted_rows

TOLERANCE = 5


def generate_random_events(seed, count):
    rng = Random(seed)
    keys = [1, 1, 1, 2, 3, None]
    times = [*range(-60, 60), None]
    events = [tuple(map(rng.choice, (keys, times, "ab"))) for _ in range(count)]
    return events + events[:10] + [(1, 7, None), (1, 7, "c"), (4, 0, None)]


LEFT = generate_random_events(1, 200) + [(4, 1, "a")]
RIGHT = generate_random_events(2, 70)


@pytest.fixture(scope="module")
def sides(spark):
    left_df = spark.createDataFrame(LEFT, "key bigint, time bigint, label string")
    right_df = spark.createDataFrame(RIGHT, "key bigint, since bigint, name string")
    return left_df, right_df, ["key"], F.col("time"), F.col("since")


def find_expected_matches(row, tolerance):
    left_key, left_time, _ = row
    return [
        (right_time, name)
        for right_key, right_time, name in RIGHT
        if None not in (left_key, left_time, right_time)
        and right_key == left_key
        and 0 < left_time - right_time <= (tolerance or 1e9)
    ]


@pytest.mark.parametrize(
    "slot, within", [(TOLERANCE, TOLERANCE), (16, TOLERANCE), (1, None), (16, None)]
)
def test_asof_join_matches_latest_strictly_earlier_row(sides, slot, within):
    def find_latest_match(row):
        return max(
            find_expected_matches(row, within),
            key=lambda match: (match[0], match[1] or ""),
            default=(None, None),
        )

    joined_df = asof_join(*sides, slot=slot, within=within, how="left")
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, *find_latest_match(row)) for row in LEFT],
    )


def test_asof_join_rejects_slot_shorter_than_tolerance(sides):
    with pytest.raises(ValueError, match="slot"):
        asof_join(*sides, slot=TOLERANCE - 1, within=TOLERANCE)


def test_band_join_returns_each_pair_once(sides):
    expected = [
        (*row, *match)
        for row in LEFT
        for match in find_expected_matches(row, TOLERANCE)
    ]
    assert_same_rows(collect_sorted_rows(band_join(*sides, within=TOLERANCE)), expected)


def test_band_semi_join_keeps_matched_rows(sides):
    expected = [row for row in LEFT if find_expected_matches(row, TOLERANCE)]
    assert_same_rows(
        collect_sorted_rows(band_semi_join(*sides, within=TOLERANCE)), expected
    )


@pytest.mark.parametrize("width", [None, 1, 7])
def test_running_sums_accumulate_across_blocks(spark, width):
    events = [(key, time, 1) for key, time, _ in LEFT if time is not None]
    df = spark.createDataFrame(events, "key bigint, time bigint, n bigint")
    block = floor_div("time", width) if width else None

    def count_preceding(key, time):
        return sum(event[0] == key and event[1] < time for event in events) or None

    expected = {
        (*event[:2], events.count(event), count_preceding(*event[:2]))
        for event in events
    }
    assert_same_rows(
        collect_sorted_rows(
            with_preceding_aggregates(df, ["key"], "time", {"n": F.sum}, block)
        ),
        expected,
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key bigint, name string"
    )
    assert_same_rows(
        collect_sorted_rows(skew_aware_join(df, lookup_df, ["key"])),
        [(0, None), (1, "one"), (None, None)],
    )
    assert_same_rows(
        collect_sorted_rows(null_safe_semi_join(df, lookup_df.select("key"))),
        [(1,), (None,)],
    )
    assert collect_sorted_rows(null_safe_anti_join(df, lookup_df.select("key"))) == [
        (0,)
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    chain = Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 600))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (8, None)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    expected = [(node, 100) for node in range(101, 400)] + [(2, 1), (3, 1)]
    expected += [(node, 500) for node in (*range(501, 600), 999)]
    assert_same_rows(collect_sorted_rows(components_df), expected)


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 1), (1, 0, 1), (2, 0, 3), (2, 3, 1), (4, 4, 2), (4, 2, 1)]],
    ids=["no edges", "cycle, loop and dead end"],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    num_nodes = 6
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * weights / weights.sum(axis=1, keepdims=True) + 0.15 / num_nodes
    )
    scores_df = page_rank(
        spark.range(num_nodes).toDF("node"),
        spark.createDataFrame(edges, "source bigint, target bigint, weight bigint"),
    )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-6
    )
