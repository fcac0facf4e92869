"""Standard marketing reports, each a single aggregation over a mart.

Each accepts the stored mart, the reconciled mart, or a deduplicated mart weighted by ``copies``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import row_multiplicity, sum_or_zero
from adcadence.functions.rates import MONEY_TOTAL, ratio, rounded_ratio
from adcadence.operators.frames import top_n_per_group
from adcadence.plans.ads.staging import NETWORK_1, NETWORK_2
from adcadence.sources.schemas import METRICS


def sum_metrics(*metrics: str, prefix: str = "total") -> list[Column]:
    """Sum the given metrics (all three by default) as ``<prefix>_<metric>``."""
    return [
        F.sum(name)
        .cast(MONEY_TOTAL if name == "spend" else "bigint")
        .alias(f"{prefix}_{name}")
        for name in metrics or METRICS
    ]


def network_performance(mart: DataFrame) -> DataFrame:
    """Return campaign and country counts, metric totals and blended rates for each network."""
    return (
        _weight_by_copies(mart)
        .groupBy("ad_network")
        .agg(
            _num_campaigns(),
            F.count_distinct("country_code").alias("num_countries"),
            *sum_metrics(),
            _blended_cpc().alias("blended_cpc"),
            _blended_ctr().alias("blended_ctr"),
        )
        .orderBy(*_order_by_spend_desc("ad_network"))
    )


def top_countries(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by spend. A campaign ID shared by both networks counts once."""
    return (
        _weight_by_copies(mart)
        .groupBy("country_code")
        .agg(
            F.max("country_name").alias("country_name"),
            _num_campaigns(),
            *sum_metrics(),
            _blended_cpc().alias("cpc"),
            _blended_ctr().alias("ctr"),
        )
        .orderBy(*_order_by_spend_desc("country_code"))
        .limit(limit)
    )


def top_states(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top states by spend, excluding those with a null name."""
    state_key = ("country_code", "state_name", "state_type")
    return (
        _weight_by_copies(mart)
        .filter((F.col("geo_granularity") == "state") & F.isnotnull("state_name"))
        .groupBy(*state_key)
        .agg(
            _num_campaigns(),
            *sum_metrics("spend", "clicks"),
            _blended_ctr().alias("ctr"),
        )
        .orderBy(*_order_by_spend_desc(*state_key))
        .limit(limit)
    )


def geo_coverage(mart: DataFrame) -> DataFrame:
    """Return the percentage of each network's rows and spend at each geo granularity."""

    def pct_of_network(column: str) -> Column:
        return rounded_ratio(
            column, F.sum(column).over(Window.partitionBy("ad_network")), 100
        )

    return (
        _weight_by_copies(mart)
        .groupBy("ad_network", "geo_granularity")
        .agg(F.sum("copies").alias("num_records"), *sum_metrics("spend"))
        .withColumns(
            {
                "pct_records": pct_of_network("num_records"),
                "pct_spend": pct_of_network("total_spend"),
            }
        )
        .orderBy("ad_network", "geo_granularity")
    )


def campaign_leaders(
    mart: DataFrame, limit: int = 5, min_spend: int = 100, min_clicks: int = 50
) -> DataFrame:
    """Return the top campaigns by spend and by CTR among those spending more than ``min_spend``.

    The CTR ranking also requires more than ``min_clicks`` clicks. A renamed campaign is ranked
    separately under each name.
    """
    spend_category = "Top by Spend"
    ctr_category = "Top by CTR"
    campaign_key = ("campaign_id", "campaign_name", "ad_network")
    candidates = (
        _weight_by_copies(mart)
        .groupBy(*campaign_key)
        .agg(*sum_metrics("spend", "clicks"), _blended_ctr().alias("ctr"))
        .filter(F.col("total_spend") > min_spend)
        .select(F.explode(F.lit([spend_category, ctr_category])).alias("category"), "*")
        .filter(
            (F.col("category") == spend_category) | (F.col("total_clicks") > min_clicks)
        )
    )
    order_by = [
        F.when(
            F.col("category") == spend_category, F.col("total_spend")
        ).desc_nulls_last(),
        F.when(F.col("category") == ctr_category, F.col("ctr")).desc_nulls_last(),
        *map(F.asc_nulls_last, campaign_key),
    ]
    top_campaigns = top_n_per_group(candidates, ["category"], order_by, limit, "place")
    return top_campaigns.orderBy(F.desc("category"), "place").drop("place")


def daily_trend(mart: DataFrame, limit: int = 30) -> DataFrame:
    """Return the latest totals by date and network; ``limit`` counts rows, not days."""
    return (
        _weight_by_copies(mart)
        .groupBy("date", "ad_network")
        .agg(*sum_metrics(prefix="daily"), _blended_ctr().alias("daily_ctr"))
        .orderBy(F.desc_nulls_last("date"), "ad_network")
        .limit(limit)
    )


def completeness_profile(mart: DataFrame) -> DataFrame:
    """Count rows with state detail, a missing country name, zero spend or zero impressions."""
    conditions = {
        "Total Records": F.lit(True),
        "Records with State Detail": F.isnotnull("state_name"),
        "Records with Missing Country Name": F.isnull("country_name"),
        "Records with Zero Spend": F.col("spend") == 0,
        "Records with Zero Impressions": F.col("impressions") == 0,
    }
    counts = (
        sum_or_zero(F.when(condition, row_multiplicity(mart))).alias(label)
        for label, condition in conditions.items()
    )
    return mart.agg(*counts).unpivot([], list(conditions), "metric", "value")


def cross_network_geo(mart: DataFrame) -> DataFrame:
    """Compare the networks' spend and CTR in countries where both report spend."""

    def sum_metric(network: str, metric: str) -> Column:
        return F.sum(F.when(F.col("ad_network") == network, F.col(metric)))

    def compute_ctr(network: str) -> Column:
        return rounded_ratio(
            sum_metric(network, "clicks"), sum_metric(network, "impressions"), 100
        )

    combined_spend = F.col("network_1_spend") + F.col("network_2_spend")
    return (
        _weight_by_copies(mart)
        .groupBy("country_code")
        .agg(
            sum_metric(NETWORK_1, "spend").cast(MONEY_TOTAL).alias("network_1_spend"),
            sum_metric(NETWORK_2, "spend").cast(MONEY_TOTAL).alias("network_2_spend"),
            compute_ctr(NETWORK_1).alias("network_1_ctr"),
            compute_ctr(NETWORK_2).alias("network_2_ctr"),
        )
        .filter(combined_spend.isNotNull())
        .orderBy(combined_spend.desc(), F.asc_nulls_last("country_code"))
    )


def network_mean_ctr(mart: DataFrame) -> DataFrame:
    """Return metric totals and the unweighted mean of row-level CTR for each network."""
    return (
        _weight_by_copies(mart).groupBy("ad_network").agg(*sum_metrics(), _mean_ctr())
    )


def top_clicked_countries(mart: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top countries by spend with their blended CPC, using only rows with clicks."""
    country_key = ("country_code", "country_name")
    return (
        _weight_by_copies(mart)
        .filter(F.col("clicks") > 0)
        .groupBy(*country_key)
        .agg(*sum_metrics("spend", "clicks"))
        .withColumn("blended_cpc", ratio("total_spend", "total_clicks"))
        .orderBy(*_order_by_spend_desc(*country_key))
        .limit(limit)
    )


def state_mean_ctr(mart: DataFrame) -> DataFrame:
    """Return total spend and the unweighted mean of row-level CTR for each named state."""
    state_key = ("country_code", "state_name", "geo_granularity")
    return (
        _weight_by_copies(mart)
        .filter(F.isnotnull("state_name"))
        .groupBy(*state_key)
        .agg(*sum_metrics("spend"), _mean_ctr())
        .orderBy(*_order_by_spend_desc(*state_key))
    )


def _weight_by_copies(mart: DataFrame) -> DataFrame:
    """Multiply each row's metrics by ``copies`` so that sums account for every duplicate."""
    copies = row_multiplicity(mart)
    return mart.withColumns(
        {"copies": copies, **{name: F.col(name) * copies for name in METRICS}}
    )


def _blended_cpc() -> Column:
    return rounded_ratio(F.sum("spend"), F.sum("clicks"))


def _blended_ctr() -> Column:
    return rounded_ratio(F.sum("clicks"), F.sum("impressions"), 100)


def _mean_ctr() -> Column:
    non_null_count = F.sum(F.when(F.isnotnull("ctr"), F.col("copies")))
    return (F.sum(F.col("ctr") * F.col("copies")) / non_null_count).alias("avg_ctr")


def _num_campaigns() -> Column:
    return F.count_distinct("campaign_id").alias("num_campaigns")


def _order_by_spend_desc(*tie_breakers: str) -> list[Column]:
    return [F.desc_nulls_last("total_spend"), *map(F.asc_nulls_last, tie_breakers)]
