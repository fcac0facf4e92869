"""Estimate the effect of each network's spend on sign-ups per market (a country or test region).

    sign-ups = organic + sum over networks of effect * adstock ** elasticity

Adstock is an exponentially weighted mean of spend to date, with a daily decay factor of
``carry_over``. An elasticity below 1 gives diminishing returns. Both parameters are shared by all
markets and chosen by grid search. Effects are fitted per market by non-negative least squares,
which for two networks has a closed form in a few sums, so the whole grid is fitted in one
aggregation. Where a market's data is uninformative, its effects are shrunk towards the pooled
estimate for a market of its size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, deterministic_sum, sum_or_zero
from adcadence.functions.names import normalize_country_code
from adcadence.functions.ordering import max_row
from adcadence.functions.rates import MONEY_TOTAL
from adcadence.functions.times import day_of
from adcadence.operators.frames import union_by_name
from adcadence.plans.ads.staging import NETWORK_1, NETWORK_2
from adcadence.sources.schemas import LOADED_AT
from adcadence.sources.scratch import materialize

CARRY_OVERS = [0.0, 0.2, 0.4, 0.6, 0.8]
ELASTICITIES = [0.3, 0.5, 0.7, 0.9]
HOLDOUT_DAYS = 14
# Budget is reallocated only when one network is better by more than this many standard errors.
EVIDENCE_THRESHOLD = 2.0
# Daily sign-ups more than this many interquartile ranges above the upper quartile are outliers.
OUTLIER_THRESHOLD = 3

_NETWORKS = {1: NETWORK_1, 2: NETWORK_2}
_SHAPE_PARAMS = ["carry_over", "elasticity"]
# Covariances needed for least squares; x1 and x2 are the networks' saturated adstock values.
_COVARIANCES = {
    "s11": ("x1", "x1"),
    "s12": ("x1", "x2"),
    "s22": ("x2", "x2"),
    "t1": ("x1", "signups"),
    "t2": ("x2", "signups"),
    "variance": ("signups", "signups"),
}


def estimate_signup_response(mart: DataFrame, signups: DataFrame) -> DataFrame:
    """Return the fitted effect and suggested budget allocation per country and network.

    ``effect_error`` is the effect's standard error, and ``marginal_cost_per_signup`` is the cost of
    one more sign-up at the mean daily spend. ``suggested_spend_share`` moves from
    ``current_spend_share`` towards the split that equalises marginal cost across both networks, by
    an amount that depends on the statistical evidence for a difference in cost.

    The last two weeks are held out from training: ``held_out_error`` is the model's holdout RMSE,
    and ``constant_error`` is that of a baseline that always predicts the training mean.
    """
    column_mapping = {"market": "country_code", "market_signups": "country_signups"}
    return _fit_response_model(_build_daily_panel(mart, signups)).withColumnsRenamed(
        column_mapping
    )


def estimate_experiment_response(experiment: DataFrame) -> DataFrame:
    """Like ``estimate_signup_response``, per test market; randomised budgets make effects causal.

    The latest load for each market and date is used. Days that are missing, have a null or negative
    value, or have outlier sign-ups far above the market's usual range are excluded from training
    and evaluation. Markets with no training days are omitted from the result.
    """
    return _fit_response_model(_build_experiment_panel(experiment)).withColumnRenamed(
        "market", "market_id"
    )


def _fit_response_model(panel: DataFrame) -> DataFrame:
    panel = materialize(panel)
    grid = add_adstock_features(panel, CARRY_OVERS, ELASTICITIES)
    moments = materialize(
        _compute_moments(grid.filter("NOT held_out AND signups IS NOT NULL"))
    )
    # A count's variance grows with its mean, so divide by the mean or large markets would dominate.
    score = deterministic_sum(
        F.try_divide(_solve_non_negative_effects()["explained"], "mean_signups")
    ).alias("merit")
    best_params = (
        moments.groupBy(*_SHAPE_PARAMS)
        .agg(score)
        .orderBy(F.desc("merit"), *_SHAPE_PARAMS)
        .first()
    )
    carry_over, elasticity = (
        best_params[:2] if best_params else (CARRY_OVERS[0], ELASTICITIES[0])
    )
    is_best = (F.col("carry_over") == carry_over) & (F.col("elasticity") == elasticity)
    fits = (
        _add_prior(moments.filter(is_best))
        .withColumn("fit", _solve_non_negative_effects())
        .select("*", "fit.*")
    )
    daily_features = add_adstock_features(panel, [carry_over], [elasticity]).drop(
        *_SHAPE_PARAMS
    )
    return _summarize_network_effects(daily_features.join(fits, "market"))


def _build_experiment_panel(experiment: DataFrame) -> DataFrame:
    """Build a panel with one row per test market and day, from its first date to its last."""
    latest = max_row(LOADED_AT, "signups", "net1_spend", "net2_spend").alias("latest")
    daily_metrics = materialize(
        experiment.filter(all_not_null("market_id", "date"))
        .groupBy(F.col("market_id").alias("market"), "date")
        .agg(latest)
        .select(
            "market", "date", "latest.net1_spend", "latest.net2_spend", "latest.signups"
        )
        .withColumnsRenamed({f"net{n}_spend": f"spend{n}" for n in _NETWORKS})
    )
    is_holdout = (
        F.datediff(daily_metrics.agg(F.max("date")).scalar(), "date") < HOLDOUT_DAYS
    )
    q1, q3 = (F.percentile("learned", quantile) for quantile in (0.25, 0.75))
    date_spine = (
        daily_metrics.withColumn("learned", F.when(~is_holdout, F.col("signups")))
        .groupBy("market")
        .agg(
            F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date"),
            (q3 + OUTLIER_THRESHOLD * (q3 - q1 + 1)).alias("ceiling"),
        )
    )
    is_valid = F.expr("spend1 >= 0 AND spend2 >= 0 AND signups BETWEEN 0 AND ceiling")
    return date_spine.join(daily_metrics, ["market", "date"], "left").select(
        "market",
        "date",
        *(F.zeroifnull(f"spend{n}").alias(f"spend{n}") for n in _NETWORKS),
        F.when(is_valid, F.col("signups")).alias("signups"),
        is_holdout.alias("held_out"),
    )


def _build_daily_panel(mart: DataFrame, signups: DataFrame) -> DataFrame:
    """Build a panel with one row per advertised country and day in the mart's date range."""
    spend_totals = [
        sum_or_zero(F.when(F.col("ad_network") == name, F.col("spend"))).alias(
            f"spend{network}"
        )
        for network, name in _NETWORKS.items()
    ]
    signup_events = signups.select(day_of("first_login"), "country", F.lit(1))
    daily_metrics = materialize(
        union_by_name([mart, signup_events.toDF("date", "country_code", "signups")])
        .groupBy(normalize_country_code("country_code").alias("country_code"), "date")
        .agg(
            *spend_totals,
            F.count("signups").alias("signups"),
            F.count("ad_network").alias("ads"),
        )
        .filter(all_not_null("country_code", "date"))
    )
    days_with_ads = daily_metrics.filter(F.col("ads") > 0)
    date_range = days_with_ads.agg(F.min("date"), F.max("date")).first()
    start_date, end_date = (F.lit(day).cast("date") for day in date_range)
    countries = days_with_ads.select("country_code").distinct()
    date_spine = countries.withColumn(
        "date", F.explode(F.sequence(start_date, end_date))
    )
    return date_spine.join(daily_metrics, ["country_code", "date"], "left").select(
        F.col("country_code").alias("market"),
        "date",
        *(F.zeroifnull(name).alias(name) for name in ("spend1", "spend2", "signups")),
        (F.datediff(end_date, "date") < HOLDOUT_DAYS).alias("held_out"),
    )


def add_adstock_features(
    panel: DataFrame, carry_overs: Sequence[float], elasticities: Sequence[float]
) -> DataFrame:
    """Expand the panel over the parameter grid, adding ``adstock ** elasticity`` as x1 and x2."""
    decay = F.col("carry_over")

    def append_adstock(acc: Column, spend: Column) -> Column:
        clipped_spend = F.greatest(spend.cast("double"), F.lit(0.0))
        return F.array_append(
            acc, F.element_at(acc, -1) * decay + clipped_spend * (1 - decay)
        )

    def compute_adstock(network: int) -> Column:
        padded_adstock = F.aggregate(
            f"day.spend{network}", F.array(F.lit(0.0)), append_adstock
        )
        return F.slice(padded_adstock, 2, F.size("day")).alias(f"x{network}")

    sortable_row = F.struct("date", *(name for name in panel.columns if name != "date"))
    return (
        panel.groupBy("market")
        .agg(F.sort_array(F.collect_list(sortable_row)).alias("day"))
        .withColumn("carry_over", F.explode(F.lit(list(carry_overs))))
        .select(
            "carry_over",
            F.inline(F.arrays_zip("day", *map(compute_adstock, _NETWORKS))),
        )
        .select("day.*", "carry_over", "x1", "x2")
        .withColumn("elasticity", F.explode(F.lit(list(elasticities))))
        .withColumns(
            {f"x{n}": F.col(f"x{n}") ** F.col("elasticity") for n in _NETWORKS}
        )
    )


def _compute_moments(panel: DataFrame) -> DataFrame:
    def mean(value: Column | str) -> Column:
        return deterministic_sum(value) / F.count("*")

    def covariance(left: str, right: str) -> Column:
        return mean(F.col(left) * F.col(right)) - mean(left) * mean(right)

    return panel.groupBy("market", *_SHAPE_PARAMS).agg(
        F.count("*").alias("days"),
        *(mean(name).alias(f"mean_{name}") for name in ("x1", "x2", "signups")),
        *(covariance(*pair).alias(name) for name, pair in _COVARIANCES.items()),
    )


def _solve_non_negative_effects() -> Column:
    """Return the best non-negative least squares fit using both networks, either one or neither."""
    s11, s12, s22, t1, t2 = map(F.col, ("s11", "s12", "s22", "t1", "t2"))

    def build_candidate(effect1: Column, effect2: Column) -> Column:
        explained_variance = (effect1 * t1 + effect2 * t2).alias("explained")
        fit = F.struct(
            explained_variance, effect1.alias("effect1"), effect2.alias("effect2")
        )
        return F.when((effect1 >= 0) & (effect2 >= 0), fit)

    # Skip the joint fit when spends are nearly collinear, as their effects aren't identifiable.
    determinant = F.when(s12 * s12 < 0.999 * s11 * s22, s11 * s22 - s12 * s12)
    zero = F.lit(0.0)
    return F.greatest(
        build_candidate(
            (t1 * s22 - t2 * s12) / determinant, (t2 * s11 - t1 * s12) / determinant
        ),
        build_candidate(F.when(s11 > 0, t1 / s11), zero),
        build_candidate(zero, F.when(s22 > 0, t2 / s22)),
        build_candidate(zero, zero),
    )


def _add_prior(moments: DataFrame) -> DataFrame:
    """Add a Gaussian prior that shrinks each market's effects towards the pooled effects.

    Pooled effects come from fitting all markets together, with spend normalised by market size.
    The prior's standard deviation is the mean of the two pooled effects, scaled to the market.
    """
    market_size = F.col("mean_signups")
    scale = market_size ** (1 - F.col("elasticity"))

    def pool_covariance(name: str) -> Column:
        rescaled = F.col(name) * scale ** sum(
            variable != "signups" for variable in _COVARIANCES[name]
        )
        return deterministic_sum(F.try_divide(rescaled, market_size)).alias(name)

    (pooled_fit,) = (
        moments.agg(*map(pool_covariance, _COVARIANCES))
        .select(_solve_non_negative_effects())
        .first()
    )
    noise = (F.col("variance") - _solve_non_negative_effects()["explained"]) / F.col(
        "days"
    )
    prior_stddev = (F.col("usual1") + F.col("usual2")) / 2
    ridge_penalty = F.col("pull")
    return (
        moments.withColumns(
            {f"usual{n}": scale * pooled_fit[f"effect{n}"] for n in _NETWORKS}
        )
        .withColumns({"noise": F.abs(noise), "pull": noise / (prior_stddev**2 + 1e-12)})
        .withColumns({f"s{n}{n}": F.col(f"s{n}{n}") + ridge_penalty for n in _NETWORKS})
        .withColumns(
            {
                f"t{n}": F.col(f"t{n}") + ridge_penalty * F.col(f"usual{n}")
                for n in _NETWORKS
            }
        )
    )


def _summarize_network_effects(fitted_panel: DataFrame) -> DataFrame:
    """Aggregate the fitted daily panel to one row per market and network."""
    effects = {n: F.col(f"effect{n}") for n in _NETWORKS}
    baseline = F.col("mean_signups")
    lift = sum(effects[n] * (F.col(f"x{n}") - F.col(f"mean_x{n}")) for n in _NETWORKS)

    def holdout_rmse(prediction: Column) -> Column:
        squared_error = F.when(F.col("held_out"), (F.col("signups") - prediction) ** 2)
        return F.sqrt(
            F.try_divide(deterministic_sum(squared_error), F.count_if("held_out"))
        )

    def saturation_slope(n: int) -> Column:
        spend = F.sum(f"spend{n}").cast("double")
        elasticity = F.col("elasticity")
        return elasticity * F.when(spend > 0, spend / F.count("*")) ** (elasticity - 1)

    market_metrics = {
        "market_signups": F.sum("signups"),
        "held_out_error": holdout_rmse(baseline + lift),
        "constant_error": holdout_rmse(baseline),
    }
    fit_columns = [*_SHAPE_PARAMS, *effects.values(), "noise", "s11", "s12", "s22"]
    markets = fitted_panel.groupBy("market", *fit_columns).agg(
        *(F.sum(f"spend{n}").alias(f"spend{n}") for n in _NETWORKS),
        *(saturation_slope(n).alias(f"steepness{n}") for n in _NETWORKS),
        *(
            deterministic_sum(effects[n] * F.col(f"x{n}")).alias(f"attributed{n}")
            for n in _NETWORKS
        ),
        *(value.alias(name) for name, value in market_metrics.items()),
    )
    network_rows = F.inline(F.array(*map(_network_metrics, _NETWORKS)))
    return markets.select("market", network_rows, *_SHAPE_PARAMS, *market_metrics)


def _network_metrics(network: int) -> Column:
    def share_of_total(amounts: dict[int, Column]) -> Column:
        return F.try_divide(amounts[network], sum(amounts.values()))

    slopes = {n: F.col(f"effect{n}") * F.col(f"steepness{n}") for n in _NETWORKS}
    squared_error_margin = (
        _combined_effect_variance(F.col("steepness1"), -F.col("steepness2"))
        * EVIDENCE_THRESHOLD**2
    )
    reallocation_weight = F.greatest(
        1 - F.try_divide(squared_error_margin, (slopes[1] - slopes[2]) ** 2), F.lit(0.0)
    )
    current_share = share_of_total(
        {n: F.greatest(F.col(f"spend{n}"), F.lit(0.0)) for n in _NETWORKS}
    )
    optimal_share = share_of_total(
        {n: F.col(f"effect{n}") ** (1 / (1 - F.col("elasticity"))) for n in _NETWORKS}
    )
    return F.struct(
        F.lit(_NETWORKS[network]).alias("ad_network"),
        F.col(f"spend{network}").cast(MONEY_TOTAL).alias("total_spend"),
        F.col(f"effect{network}").alias("effect"),
        F.sqrt(
            _combined_effect_variance(*(F.lit(float(n == network)) for n in _NETWORKS))
        ).alias("effect_error"),
        F.col(f"attributed{network}").alias("attributed_signups"),
        F.try_divide(F.lit(1), slopes[network]).alias("marginal_cost_per_signup"),
        current_share.alias("current_spend_share"),
        (
            current_share
            + F.zeroifnull(reallocation_weight * (optimal_share - current_share))
        ).alias("suggested_spend_share"),
    )


def _combined_effect_variance(weight1: Column, weight2: Column) -> Column:
    """Return the posterior variance of ``weight1 * effect1 + weight2 * effect2``."""
    s11, s12, s22 = map(F.col, ("s11", "s12", "s22"))
    quadratic_form = weight1**2 * s22 - 2 * weight1 * weight2 * s12 + weight2**2 * s11
    return F.col("noise") * F.try_divide(quadratic_form, s11 * s22 - s12 * s12)
