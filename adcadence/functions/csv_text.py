"""Strict RFC 4180 parsing of CSV text stored in a column.

Spark's CSV reader repairs malformed quoting and maps fields by position, so it cannot produce
validation errors to report to a provider. These regexes detect such errors. They use possessive
quantifiers throughout, which keeps matching linear and avoids stack overflows on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcadence.functions.columns import column
from adcadence.functions.names import blank_to_null

_RECORD_PATTERN = r'(?:"[^"]*+"?+|[^"\r\n]++|\r(?!\n))++'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
_NUMBER_PATTERN = r"\A *-?[0-9]++(?:\.[0-9]++)? *\z"


def split_records(content: Column | str) -> Column:
    """Split text on unquoted line breaks, dropping any byte-order mark and empty lines."""
    return F.regexp_extract_all(
        F.regexp_replace(content, r"\A\x{FEFF}", ""), F.lit(_RECORD_PATTERN), 0
    )


def is_well_quoted(record: Column | str) -> Column:
    """Check that quotes enclose only whole fields and embedded quotes are escaped by doubling."""
    record = column(record)
    return ~record.contains('"') | record.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(record: Column | str) -> Column:
    """Split a correctly quoted record into unquoted field values."""
    record = column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    plain_fields = F.split(record, ",")
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def parse_value(text: Column | str, data_type: str) -> Column:
    """Parse a field as the given type, returning null if it is empty, malformed or out of range.

    Dates must be valid ``YYYY-MM-DD`` dates and numbers must be plain decimals; surrounding spaces
    are allowed. Numbers are rounded half away from zero to fit the type.
    """
    text = column(text)
    if data_type == "string":
        return blank_to_null(text)
    if data_type == "timestamp_ntz":
        return text.try_cast(data_type)
    if data_type == "date":
        return F.when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    number = text.try_cast("decimal(19,0)") if data_type == "bigint" else text
    return F.when(text.rlike(_NUMBER_PATTERN), number.try_cast(data_type))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
