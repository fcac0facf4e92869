"""Segment users by practice volume, frequency and variety."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import array_index_of, deterministic_sum
from adcadence.functions.times import day_of
from adcadence.plans.activity.dimension import join_user_features
from adcadence.plans.activity.events import union_events, get_distinct_users
from adcadence.sources.schemas import CHALLENGES, LOGINS, PLAYS, Tables
from adcadence.sources.scratch import materialize

FEATURE_COLUMNS = ("plays", "challenges", "distinct_songs", "active_days")
START_POINTS = 5_000
RESTARTS = 8
MAX_ITERATIONS = 100
TOLERANCE = 1e-3


def practice_profiles(events: Tables) -> DataFrame:
    """Count distinct plays, challenges, songs and active days for each user who has logged in."""
    feature_sources = {
        "plays": (events[PLAYS], "event_id"),
        "challenges": (events[CHALLENGES], "event_id"),
        "distinct_songs": (events[PLAYS], "song_name"),
        "active_days": (union_events(events), day_of("event_at")),
    }
    counts = (
        df.groupBy("user_id").agg(F.count_distinct(column).alias(name))
        for name, (df, column) in feature_sources.items()
    )
    users = get_distinct_users({LOGINS: events[LOGINS]})
    return join_user_features(users, *counts).fillna(0, list(FEATURE_COLUMNS))


def segment_users(events: Tables, num_segments: int, seed: int) -> DataFrame:
    """Cluster users by k-means on standardised log features; segment 0 is the least active.

    Centroids are initialised from ``START_POINTS`` points sampled by a seeded hash. Each iteration
    then aggregates over all users, so the procedure doesn't depend on data size or partitioning.
    """
    profiles = materialize(practice_profiles(events))
    points = profiles.groupBy(*FEATURE_COLUMNS).count()
    features = _standardise_features(points)
    centroids = _init_centroids(points, features, num_segments, seed)
    for _ in range(MAX_ITERATIONS):
        means = (
            deterministic_sum(feature * F.col("count")) / F.sum("count")
            for feature in features
        )
        previous_centroids = centroids.copy()
        for segment, *mean in (
            points.groupBy(_nearest_centroid(features, centroids)).agg(*means).collect()
        ):
            centroids[segment] = mean
        if np.abs(centroids - previous_centroids).max() < TOLERANCE:
            break
    sorted_centroids = centroids[centroids.sum(axis=1).argsort()]
    return profiles.withColumn("segment", _nearest_centroid(features, sorted_centroids))


def _init_centroids(
    points: DataFrame, features: list[Column], num_segments: int, seed: int
) -> np.ndarray:
    """Initialise centroids by clustering a priority sample of points, weighted by user count."""
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), *FEATURE_COLUMNS), F.lit(2**32)) + 1
    ) / 2**32
    prioritised = points.select(
        (F.col("count") / uniform).alias("priority"), "count", *features
    )
    rows = np.array(
        prioritised.orderBy(F.desc("priority"), *FEATURE_COLUMNS)
        .limit(START_POINTS + 1)
        .collect()
    )
    if not len(rows):
        return np.zeros((1, len(features)))
    sample = rows[:START_POINTS]
    threshold = rows[START_POINTS:, 0].sum()
    rng = np.random.default_rng(abs(seed))
    fits = (
        _k_means(sample[:, 2:], sample[:, 1].clip(threshold), num_segments, rng)
        for _ in range(RESTARTS)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def _k_means(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means on distinct points with k-means++ seeding; return cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    for _ in range(min(num_segments, len(points))):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        previous_centroids = centroids.copy()
        labels = squared_distances(centroids).argmin(axis=1)
        for segment in np.unique(labels):
            centroids[segment] = np.average(
                points, axis=0, weights=weights * (labels == segment)
            )
        if np.array_equal(centroids, previous_centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _nearest_centroid(point: list[Column], centroids: np.ndarray) -> Column:
    distances = F.array(
        *(
            _squared_distance(point, centroid)
            for centroid in centroids.round(9).tolist()
        )
    )
    return array_index_of(distances, F.array_min(distances))


def _squared_distance(point: list[Column], centroid: list[float]) -> Column:
    return sum(
        (value - centroid_value) ** 2 for value, centroid_value in zip(point, centroid)
    )


def _standardise_features(points: DataFrame) -> list[Column]:
    """Return each feature's z-score of ln(1 + x) over all users, or 0 if it is constant."""

    def weighted_mean(value: Column) -> Column:
        return deterministic_sum(value * F.col("count")) / F.sum("count")

    def mean_and_stddev(value: Column) -> Column:
        stddev = F.sqrt(weighted_mean(value * value) - weighted_mean(value) ** 2)
        return F.struct(
            weighted_mean(value), F.when(F.min(value) < F.max(value), stddev)
        )

    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(
            log_features, points.agg(*map(mean_and_stddev, log_features)).first()
        )
    ]
