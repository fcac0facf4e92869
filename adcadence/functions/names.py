"""Extract country codes and other attributes from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcadence.functions.columns import column

# A country code in a campaign name: two uppercase letters between underscores.
COUNTRY_CODE_PATTERN = "_([A-Z]{2})_"

# Network 2's naming convention, with one capture group per attribute.
NAME_ATTRIBUTES = ("platform", "country_code", "audience", "targeting", "suffix")
CAMPAIGN_NAME_PATTERN = (
    r"(?s)\Aad_network_2_([^_]+)_([A-Z]{2})_([^_]*)(?:_([^_]*)(?:_(.*))?)?\z"
)


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def extract_country_code(name: Column | str) -> Column:
    """Extract the first country code from a campaign name; '' if absent, null for a null name."""
    return F.regexp_extract(name, COUNTRY_CODE_PATTERN, 1)


def follows_convention(name: Column | str) -> Column:
    """Check whether a campaign name follows network 2's naming convention."""
    return F.coalesce(column(name).rlike(CAMPAIGN_NAME_PATTERN), F.lit(False))


def parse_name_attributes(name: Column | str) -> list[Column]:
    """Parse a network 2 campaign name into attribute columns; missing attributes are null."""
    return [
        blank_to_null(F.regexp_extract(name, CAMPAIGN_NAME_PATTERN, group)).alias(
            attribute
        )
        for group, attribute in enumerate(NAME_ATTRIBUTES, start=1)
    ]


def normalize_country_code(code: Column | str) -> Column:
    """Trim spaces and uppercase ASCII letters so codes match across source systems."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return blank_to_null(F.translate(F.trim(code), letters, letters.upper()))
