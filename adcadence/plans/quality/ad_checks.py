"""Data quality check definitions for the staged ad feeds and the mart."""

from adcadence.plans.ads.staging import NETWORK_1, NETWORK_2
from adcadence.plans.quality.checks import (
    AcceptedValuesCheck,
    RowCheck,
    UniqueCheck,
    not_null,
    unique,
)
from adcadence.sources.schemas import (
    CAMPAIGN_UPDATES,
    COUNTRY_REPORT,
    GEO_DICTIONARY,
    METRICS,
    NETWORK2_REPORT,
    STATE_REPORT,
)

MART = "mart"

# Accepted location types in network 1's geo dictionary.
LOCATION_TYPES = (
    "Country",
    "State",
    "City",
    "District",
    "Postal Code",
    "Union Territory",
    "Province",
    "Region",
)

_CAMPAIGN_DAY_KEY = ("date", "ad_network", "campaign_id")
REQUIRED_IN_MART = (*_CAMPAIGN_DAY_KEY, "country_code", *METRICS)

UNIQUE_LOCATION = unique(GEO_DICTIONARY, "location_id")
ACCEPTED_VALUES = (
    AcceptedValuesCheck(GEO_DICTIONARY, "location_type", LOCATION_TYPES),
    AcceptedValuesCheck(MART, "ad_network", (NETWORK_1, NETWORK_2)),
    AcceptedValuesCheck(MART, "geo_granularity", ("country", "state")),
)
NON_NEGATIVE = RowCheck(
    MART,
    "non_negative",
    fails_when=" OR ".join(f"{metric} < 0" for metric in METRICS),
    shown=(*_CAMPAIGN_DAY_KEY, *METRICS),
)
CLICKS_WITHIN_IMPRESSIONS = RowCheck(
    MART,
    "clicks_within_impressions",
    fails_when="clicks > impressions",
    shown=(*_CAMPAIGN_DAY_KEY, "impressions", "clicks"),
)
GEO_RESOLVED = RowCheck(
    MART,
    "geo_resolved",
    fails_when=f"ad_network = '{NETWORK_1}' AND (country_code IS NULL OR country_name IS NULL)",
    shown=(*_CAMPAIGN_DAY_KEY, "country_code", "country_name"),
)
COUNTRY_EXTRACTED = RowCheck(
    MART,
    "country_extracted",
    fails_when=f"ad_network = '{NETWORK_2}' AND country_code IS NULL",
    shown=(*_CAMPAIGN_DAY_KEY, "campaign_name", "country_code"),
)
GRAIN = UniqueCheck(
    MART,
    "grain",
    key=(
        *_CAMPAIGN_DAY_KEY,
        "country_code",
        "coalesce(state_name, 'NO_STATE') AS state_name",
    ),
)

AD_CHECKS = (
    *not_null(CAMPAIGN_UPDATES, "campaign_id"),
    *not_null(GEO_DICTIONARY, "location_id", "country_code"),
    *not_null(COUNTRY_REPORT, "date", "campaign_id", "country_id", *METRICS),
    *not_null(STATE_REPORT, "date", "campaign_id", "country_id", "state_id", *METRICS),
    *not_null(NETWORK2_REPORT, "campaign_id", "campaign_name", "date", *METRICS),
    *not_null(MART, *REQUIRED_IN_MART),
    UNIQUE_LOCATION,
    *ACCEPTED_VALUES,
    NON_NEGATIVE,
    CLICKS_WITHIN_IMPRESSIONS,
    GEO_RESOLVED,
    COUNTRY_EXTRACTED,
    GRAIN,
)
