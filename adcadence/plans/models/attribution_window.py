"""Learn the probability that a play came from a challenge, replacing a fixed two-second window.

The gap from the user's latest challenge to a play is modelled as a mixture. Plays started from the
challenge follow it after a log-normal reaction time. Background plays arrive at a constant rate
that varies by user, which gives exponential gaps on many scales. Spark aggregates all gaps into a
histogram of a few hundred bins, which is sufficient to fit the model, and then scores every play.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.times import epoch_micros
from adcadence.operators.temporal import asof_join
from adcadence.plans.activity.attribution import (
    MATCH_COLUMNS,
    MINUTE_MICROS,
    WINDOW_MS,
    gap_ms,
)
from adcadence.plans.activity.events import get_valid_openings, get_valid_plays
from adcadence.sources.scratch import materialize

BINS_PER_DOUBLING = 8
# Enough bins to cover any gap between two timestamps.
BINS = 56 * BINS_PER_DOUBLING
INITIAL_REACTION_MS = 1_000
# Mean gaps of the background components, from half a minute to many years.
BACKGROUND_MEANS_MS = 30_000 * 4.0 ** np.arange(14)
EM_ITERATIONS = 200


def estimate_attribution_probabilities(
    plays: DataFrame, challenges: DataFrame
) -> DataFrame:
    """Return each distinct play with its latest preceding challenge and attribution probability."""
    timestamps = epoch_micros("played_at"), epoch_micros("opened_at")
    join_inputs = get_valid_plays(plays).distinct(), get_valid_openings(challenges)
    joined = asof_join(
        *join_inputs, ["user_id"], *timestamps, slot=10 * MINUTE_MICROS, how="left"
    )
    gaps = materialize(joined.withColumn("gap_ms", gap_ms()))

    gap_bin = F.floor(F.log2(F.col("gap_ms") + 1) * BINS_PER_DOUBLING).cast("int")
    histogram = np.zeros(BINS)
    for index, count in (
        gaps.filter(F.isnotnull("gap_ms")).groupBy(gap_bin).count().collect()
    ):
        histogram[index] = count
    probability = F.get(F.lit(fit_prompted_share(histogram)), gap_bin)
    return gaps.select(
        *MATCH_COLUMNS,
        F.zeroifnull(probability).alias("challenge_probability"),
        F.coalesce(F.col("gap_ms") <= WINDOW_MS, F.lit(False)).alias(
            "within_two_seconds"
        ),
    )


def fit_prompted_share(histogram: np.ndarray) -> np.ndarray:
    """Fit the mixture by expectation maximisation and return each bin's attribution probability."""
    log_gap = (np.arange(BINS) + 0.5) / BINS_PER_DOUBLING * np.log(2)
    scaled_gap = np.exp(log_gap) / BACKGROUND_MEANS_MS[:, None]
    # A uniform component absorbs outliers (e.g. clock errors) that would distort the others.
    background = np.vstack(
        [scaled_gap * np.exp(-scaled_gap), np.full(BINS, 1 / log_gap[-1])]
    )
    prior_mean = np.log(INITIAL_REACTION_MS)
    mean = prior_mean
    variance = 1.0
    weights = np.ones(1 + len(background))
    for _ in range(EM_ITERATIONS):
        reaction = np.exp(-((log_gap - mean) ** 2) / (2 * variance)) / np.sqrt(
            2 * np.pi * variance
        )
        density = weights[:, None] * np.vstack([reaction, background])
        responsibilities = density / density.sum(axis=0)
        # A pseudocount of 1 per component keeps the fit defined when there are few or no gaps.
        weights = responsibilities @ histogram + 1
        attributed_counts = responsibilities[0] * histogram
        mean = (attributed_counts @ log_gap + prior_mean) / weights[0]
        variance = (attributed_counts @ (log_gap - mean) ** 2 + 1) / weights[0]
    # Enforce monotonicity: a shorter gap must never have a lower attribution probability.
    return np.maximum.accumulate(responsibilities[0][::-1])[::-1]
