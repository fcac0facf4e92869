"""Names and declared schemas of the input tables. Schemas are never inferred."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

CAMPAIGN_UPDATES = "net1_campaign_updates"
GEO_DICTIONARY = "net1_geo_dictionary"
COUNTRY_REPORT = "net1_country_report"
STATE_REPORT = "net1_detailed_report"
NETWORK2_REPORT = "net2_report"
FEED_FILES = "feed_files"
FX_RATES = "fx_rates"
SPEND_EXPERIMENT = "spend_experiment"
LOGINS = "logins"
PLAYS = "song_played"
CHALLENGES = "challenge_opened"

NETWORK1_FEEDS = (CAMPAIGN_UPDATES, GEO_DICTIONARY, COUNTRY_REPORT, STATE_REPORT)
AD_FEEDS = (*NETWORK1_FEEDS, NETWORK2_REPORT)
AD_REPORTS = (COUNTRY_REPORT, STATE_REPORT, NETWORK2_REPORT)
EVENT_TABLES = (LOGINS, PLAYS, CHALLENGES)

# Ingestion timestamp columns added by the feed loader and the event collector.
LOADED_AT = "loaded_at"
RECEIVED_AT = "received_at"

# The event-time column of each event table.
EVENT_TIME = {
    LOGINS: "login_at",
    PLAYS: "event_happened_at",
    CHALLENGES: "event_happened_at",
}

METRICS = ("spend", "impressions", "clicks")
_METRIC_TYPES = {"spend": "decimal(18,6)", "impressions": "bigint", "clicks": "bigint"}

COLUMNS = {
    CAMPAIGN_UPDATES: {
        "campaign_id": "bigint",
        "update_date": "date",
        "name": "string",
        LOADED_AT: "timestamp_ntz",
    },
    GEO_DICTIONARY: {
        "id": "bigint",
        "country_code": "string",
        "name": "string",
        "location_type": "string",
    },
    COUNTRY_REPORT: {
        "date": "date",
        "campaign_id": "bigint",
        "country_id": "bigint",
        **_METRIC_TYPES,
        LOADED_AT: "timestamp_ntz",
    },
    STATE_REPORT: {
        "date": "date",
        "campaign_id": "bigint",
        "country_id": "bigint",
        "state_id": "bigint",
        **_METRIC_TYPES,
        LOADED_AT: "timestamp_ntz",
    },
    NETWORK2_REPORT: {
        "id": "bigint",
        "campaign_name": "string",
        "date": "date",
        **_METRIC_TYPES,
        LOADED_AT: "timestamp_ntz",
    },
    FEED_FILES: {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    FX_RATES: {
        "rate_date": "date",
        "country_code": "string",
        "currency": "string",
        "per_usd": "decimal(18,6)",
    },
    SPEND_EXPERIMENT: {
        "market_id": "bigint",
        "country_code": "string",
        "date": "date",
        "net1_spend": "decimal(18,6)",
        "net2_spend": "decimal(18,6)",
        "signups": "bigint",
        LOADED_AT: "timestamp_ntz",
    },
    LOGINS: {
        "user_id": "bigint",
        "country": "string",
        "login_at": "timestamp_ntz",
        RECEIVED_AT: "timestamp_ntz",
    },
    PLAYS: {
        "event_id": "bigint",
        "user_id": "bigint",
        "song_name": "string",
        "event_happened_at": "timestamp_ntz",
        RECEIVED_AT: "timestamp_ntz",
    },
    CHALLENGES: {
        "event_id": "bigint",
        "user_id": "bigint",
        "challenge_name": "string",
        "instrument": "string",
        "event_happened_at": "timestamp_ntz",
        RECEIVED_AT: "timestamp_ntz",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as Spark DDL."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMNS[table].items()
    )


def get_csv_columns(table: str) -> dict[str, str]:
    """Return a table's CSV schema: no load timestamp, and spend parsed to two decimal places."""
    return {
        name: "decimal(18,2)" if name == "spend" else data_type
        for name, data_type in COLUMNS[table].items()
        if name != LOADED_AT
    }
