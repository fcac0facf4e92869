"""Test that models beat simple baselines on held-out data, avoid leakage and are deterministic."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from adcadence.catalog import JOBS
from adcadence.plans.models import attribution_window
from adcadence.plans.models.signup_response import (
    estimate_signup_response,
    add_adstock_features,
)
from adcadence.sources import schemas
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    spark_settings,
    fetch_sql_rows,
)

MODELS = [name for name, job in JOBS.items() if ".models." in job.__module__]


def copy_data_with_overrides(data_dir, output_dir, **overrides):
    """Copy a data directory with rows reordered, replacing the given tables with SQL query results."""
    conn = create_duckdb_connection(data_dir)
    for name in schemas.COLUMNS:
        query = overrides.get(name, f"FROM {name}")
        conn.execute(
            f"COPY (FROM ({query}) t ORDER BY hash(t)) TO '{output_dir}/{name}.parquet'"
        )
    return str(output_dir)


@pytest.mark.parametrize("job", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert JOBS[job](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job, options, column, low, high",
    [
        ("click_rate_model", {}, "expected_ctr", 1e-9, 100 - 1e-9),
        (
            "click_rate_model",
            {"scored_from": date(2000, 1, 1)},
            "expected_ctr",
            1e-9,
            100 - 1e-9,
        ),
        ("spend_forecast", {}, "forecast_spend", 0, 1e9),
        ("signup_response_model", {}, "effect", 0, 1e9),
        ("spend_experiment_response", {}, "effect", 0, 1e9),
        ("user_return_model", {}, "return_probability", 0, 1),
        ("user_segments", {}, "segment", 0, 3),
        ("attribution_window_model", {}, "challenge_probability", 0, 1),
    ],
)
def test_predictions_are_in_range_for_edge_case_input(
    spark, awkward_dir, job, options, column, low, high
):
    predictions = collect_sorted_rows(JOBS[job](spark, awkward_dir, **options), column)
    assert predictions and all(low <= value <= high for (value,) in predictions)


def test_click_rate_model_beats_overall_ctr_baseline(spark, sample_dir, tmp_path):
    valid_rows = fetch_sql_rows(sample_dir, "rateable_report_rows")
    train_rows = [row for row in valid_rows if row[0] < date(2024, 6, 17)]
    baseline_ctr = (
        100 * sum(row[4] for row in train_rows) / sum(row[3] for row in train_rows)
    )
    scored = collect_sorted_rows(JOBS["click_rate_model"](spark, sample_dir))
    assert_same_rows([row[:5] for row in scored], set(valid_rows) - set(train_rows))
    impressions, clicks, predicted_ctr = np.array([row[3:] for row in scored]).T

    def compute_weighted_mse(prediction):
        return np.average(
            (100 * clicks / impressions - prediction) ** 2, weights=impressions
        )

    assert compute_weighted_mse(predicted_ctr) < 0.6 * compute_weighted_mse(
        baseline_ctr
    )
    zeroed_clicks_sql = """SELECT * REPLACE (if(date >= '2024-06-17', 0, clicks) AS clicks)
        FROM net1_country_report"""
    altered_dir = copy_data_with_overrides(
        sample_dir, tmp_path, net1_country_report=zeroed_clicks_sql
    )
    rescored_df = JOBS["click_rate_model"](spark, altered_dir)
    assert {(*row[:3], row[5]) for row in scored} <= {
        (*row[:3], row[5]) for row in collect_sorted_rows(rescored_df)
    }


def test_spend_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    spend = {
        row[:3]: row[3] for row in fetch_sql_rows(sample_dir, "daily_market_spend")
    }
    forecast = collect_sorted_rows(JOBS["spend_forecast"](spark, sample_dir))
    start = date(2024, 6, 24)
    markets = {key[:2] for key in spend if key[2] < start}
    expected_keys = [
        (*market, start + timedelta(day)) for market in markets for day in range(7)
    ]
    assert_same_rows(
        [row[:4] for row in forecast],
        [(*key, spend.get(key, 0)) for key in expected_keys],
    )

    model_error = sum(
        abs(float(actual) - predicted) for *_, actual, predicted in forecast
    )
    last_week_spend = [
        spend.get((*row[:2], row[2] - timedelta(7)), 0) for row in forecast
    ]
    baseline_error = sum(
        abs(row[3] - baseline) for row, baseline in zip(forecast, last_week_spend)
    )
    assert model_error < 0.8 * float(baseline_error)
    negated_spend_sql = "SELECT * REPLACE (if(date >= '2024-06-24', -spend, spend) AS spend) FROM net2_report"
    rescored_df = JOBS["spend_forecast"](
        spark,
        copy_data_with_overrides(sample_dir, tmp_path, net2_report=negated_spend_sql),
    )
    assert [row[4] for row in collect_sorted_rows(rescored_df)] == [
        row[4] for row in forecast
    ]


def test_return_probabilities_rank_users_and_are_calibrated(
    spark, sample_dir, tmp_path
):
    scored = collect_sorted_rows(JOBS["user_return_model"](spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in scored], fetch_sql_rows(sample_dir, "return_outcomes")
    )
    returned = np.array([row[2] for row in scored])
    probabilities = np.array([row[3] for row in scored])
    assert (probabilities[returned, None] > probabilities[~returned]).mean() >= 0.7
    assert abs(probabilities.mean() - returned.mean()) <= 0.1

    truncated_plays_sql = """FROM song_played p WHERE NOT EXISTS (
        SELECT 1 FROM logins WHERE user_id = p.user_id
        HAVING min(login_at) >= '2024-04-01'
            AND p.event_happened_at >= min(login_at) + INTERVAL 7 DAY)"""
    duplicated_logins_sql = "FROM logins UNION ALL FROM logins"
    altered_dir = copy_data_with_overrides(
        sample_dir,
        tmp_path,
        song_played=truncated_plays_sql,
        logins=duplicated_logins_sql,
    )
    assert [
        row[3]
        for row in collect_sorted_rows(JOBS["user_return_model"](spark, altered_dir))
    ] == list(probabilities)


@pytest.mark.parametrize("start_points", [5_000, 30])
def test_segments_are_compact_and_deterministic(
    spark, sample_dir, tmp_path, monkeypatch, start_points
):
    monkeypatch.setattr("adcadence.plans.models.segments.START_POINTS", start_points)
    users = collect_sorted_rows(JOBS["user_segments"](spark, sample_dir))
    assert_same_rows(
        [row[:5] for row in users], fetch_sql_rows(sample_dir, "practice_profiles")
    )
    features, labels = np.log1p([row[1:5] for row in users]), np.array(
        [row[5] for row in users]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.2 * (features**2).sum()
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(
                JOBS["user_segments"](
                    spark, copy_data_with_overrides(sample_dir, tmp_path)
                )
            )
            == users
        )


@pytest.mark.parametrize("folder, least_lift", [("sample_dir", 2), ("awkward_dir", 1)])
def test_recommendations_exclude_played_songs_and_beat_popularity_baseline(
    spark, request, folder, least_lift
):
    data_dir = request.getfixturevalue(folder)
    play_histories = fetch_sql_rows(data_dir, "repertoires")
    player_counts = pd.Series(
        [song for _, train_songs, _ in play_histories for song in train_songs]
    ).value_counts()
    popular_songs = sorted(
        player_counts.index, key=lambda song: (-player_counts[song], song)
    )
    recommendations_pdf = (
        JOBS["song_recommendations"](spark, data_dir).toPandas().sort_values("position")
    )

    baseline_hits = 0
    for user_id, train_songs, held_out_songs in play_histories:
        unplayed = [song for song in popular_songs if song not in train_songs]
        user_pdf = recommendations_pdf[recommendations_pdf.user_id == user_id]
        assert list(user_pdf.position) == list(range(1, min(10, len(unplayed)) + 1))
        assert user_pdf.song_name.is_unique and set(user_pdf.song_name) <= set(unplayed)
        assert (
            user_pdf.score.is_monotonic_decreasing and np.isfinite(user_pdf.score).all()
        )
        assert list(user_pdf.played_later) == [
            song in held_out_songs for song in user_pdf.song_name
        ]
        baseline_hits += len(set(held_out_songs) & set(unplayed[:10]))
    assert recommendations_pdf.played_later.sum() >= least_lift * baseline_hits


def test_recommendations_are_deterministic_and_ignore_held_out_plays(
    spark, sample_dir, tmp_path
):
    train_plays_sql = "FROM song_played WHERE event_happened_at < '2024-06-01'"
    full_result, train_only_result = (
        collect_sorted_rows(
            JOBS["song_recommendations"](spark, data_dir).drop("played_later")
        )
        for data_dir in (
            sample_dir,
            copy_data_with_overrides(sample_dir, tmp_path, song_played=train_plays_sql),
        )
    )
    assert_same_rows(train_only_result, full_result)


def fit_synthetic_response(spark, effects_by_country, noisy):
    """Fit the spend response model to synthetic signups with carry-over 0.6 and elasticity 0.5."""
    rng = np.random.default_rng(0)
    days = pd.date_range("2024-01-01", periods=150)
    ads, signups = [], []
    for country, effects in effects_by_country.items():
        expected_signups = np.full(len(days), 5.0)
        for network, effect in zip(("ad_network_1", "ad_network_2"), effects):
            spend = rng.integers(0, 20, len(days)) ** 2
            expected_signups += (
                effect * np.convolve(spend, 0.4 * 0.6 ** np.arange(150))[:150] ** 0.5
            )
            ads += [
                (day.date(), network, country, int(amount))
                for day, amount in zip(days, spend)
            ]
        counts = (
            rng.poisson(expected_signups)
            if noisy
            else expected_signups.round().astype(int)
        )
        signups += [(day.date(), f" {country.lower()}") for day in days.repeat(counts)]
    mart_df = spark.createDataFrame(
        ads, ["date", "ad_network", "country_code", "spend"]
    )
    users_df = spark.createDataFrame(signups, ["first_login", "country"])
    return (
        estimate_signup_response(mart_df, users_df)
        .toPandas()
        .sort_values(["country_code", "ad_network"])
    )


def test_signup_response_recovers_true_parameters(spark):
    fits_pdf = fit_synthetic_response(spark, {"FI": (3, 1), "SE": (0, 2)}, noisy=False)
    assert set(zip(fits_pdf.carry_over, fits_pdf.elasticity)) == {(0.6, 0.5)}
    assert list(fits_pdf.effect) == pytest.approx([3, 1, 0, 2], abs=0.05)
    assert list(fits_pdf.suggested_spend_share) == pytest.approx(
        [0.9, 0.1, 0, 1], abs=0.02
    )
    assert (fits_pdf.held_out_error < 0.2 * fits_pdf.constant_error).all()


def test_insignificant_effects_leave_spend_shares_unchanged(spark):
    fits_pdf = fit_synthetic_response(
        spark, dict.fromkeys(["DK", "FI", "NO", "SE"], (0.05, 0.05)), noisy=True
    )
    assert list(fits_pdf.suggested_spend_share) == pytest.approx(
        list(fits_pdf.current_spend_share)
    )
    assert (fits_pdf.effect < 4 * fits_pdf.effect_error).all()


def test_experiment_model_beats_constant_baseline_on_held_out_days(spark, sample_dir):
    fits_pdf = JOBS["spend_experiment_response"](spark, sample_dir).toPandas()
    assert not fits_pdf.duplicated(["market_id", "ad_network"]).any()
    assert fits_pdf.held_out_error.sum() < 0.8 * fits_pdf.constant_error.sum()
    assert list(
        fits_pdf.groupby("market_id").suggested_spend_share.sum().round(9).unique()
    ) == [1]


def test_adstock_has_unbounded_lookback(spark):
    rows = [
        ("FI", date(2024, 1, 1) + timedelta(day), 1000 * (day == 0), 0)
        for day in range(41)
    ]
    panel_df = spark.createDataFrame(rows, ["market", "date", "spend1", "spend2"])
    last_row = (
        add_adstock_features(panel_df, [0.8], [0.5])
        .where("date = '2024-02-10'")
        .first()
    )
    assert last_row.x1 == pytest.approx((1000 * 0.2 * 0.8**40) ** 0.5)


def test_mixture_model_beats_two_second_threshold_on_synthetic_gaps():
    rng = np.random.default_rng(0)
    is_prompted = rng.random(40_000) < 0.2
    reaction_times = rng.lognormal(np.log(2_500), 0.7, 40_000)
    gaps = np.where(is_prompted, reaction_times, rng.exponential(400_000, 40_000))
    bins = (np.log2(gaps + 1) * attribution_window.BINS_PER_DOUBLING).astype(int)
    train = slice(0, 20_000)
    held_out = slice(20_000, None)
    histogram = np.bincount(bins[train], minlength=attribution_window.BINS)
    prompted_share = attribution_window.fit_prompted_share(histogram)
    error_rate = ((prompted_share[bins] > 0.5) != is_prompted)[held_out].mean()
    assert error_rate < 0.25 * ((gaps <= 2_000) != is_prompted)[held_out].mean()
    assert prompted_share[bins[held_out]].mean() == pytest.approx(0.2, abs=0.02)


def test_every_play_is_scored_and_longer_gaps_never_score_higher(spark, sample_dir):
    scored_pdf = (
        JOBS["attribution_window_model"](spark, sample_dir)
        .toPandas()
        .sort_values("gap_ms")
    )
    assert len(scored_pdf) == len(fetch_sql_rows(sample_dir, "distinct_timed_plays"))
    assert scored_pdf.challenge_probability.is_monotonic_decreasing
    assert scored_pdf[scored_pdf.within_two_seconds].challenge_probability.min() > 0.9
    assert scored_pdf[scored_pdf.gap_ms > 60_000].challenge_probability.max() < 0.01
