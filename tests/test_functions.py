"""Test column expressions against exact Python arithmetic and the standard library CSV writer."""

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adcadence.functions import csv_text, names, times
from adcadence.functions.rates import rounded_ratio
from tests.support import collect_sorted_rows


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def test_rounded_ratio_is_exact_at_and_near_rounding_ties(spark):
    cases = [("2.01", 2), ("-2.01", 2), ("2.01", -2), ("0.29", 2), ("1", 3), ("0", 5)]
    cases += [("10049999999999999.99", 10**16), ("99999999999999999999.99", 1)]
    df = spark.createDataFrame(
        [(Decimal(a), b) for a, b in cases], "a decimal(28,2), b bigint"
    )
    for numerator, denominator, actual in df.select(
        "a", "b", rounded_ratio("a", "b")
    ).collect():
        exact = Fraction(numerator) / denominator
        hundredths = int(abs(exact) * 100 + Fraction(1, 2))
        assert actual == (hundredths if exact >= 0 else -hundredths) / 100


def test_rounded_ratio_is_null_for_zero_denominator_or_null_input(spark):
    df = spark.createDataFrame([(1, 0), (None, 1), (1, None)], "a bigint, b bigint")
    assert collect_sorted_rows(df.select(rounded_ratio("a", "b", 100))) == [(None,)] * 3


def test_timestamps_are_floored_regardless_of_session_timezone(spark):
    dst_gap_timestamp = datetime(2024, 3, 10, 2, 30, 0, 1_999)
    timestamps = [dst_gap_timestamp, datetime(1969, 12, 31, 23, 59, 59, 999_999)]
    df = spark.createDataFrame(pa.table({"at": timestamps}), "at timestamp_ntz")
    floored = collect_sorted_rows(
        df, "at", times.epoch_millis("at"), times.hour_start("at")
    )
    for timestamp, millis, hour in floored:
        assert timestamp in timestamps
        assert millis == (timestamp - times.EPOCH) // timedelta(milliseconds=1)
        assert hour == timestamp.replace(minute=0, second=0, microsecond=0)


def test_country_code_requires_surrounding_underscores(spark):
    expected = {"a_US_CA_": "US", "_USA_NA_": "NA", None: None}
    expected |= dict.fromkeys(["a_US", "a_us_b", "_\u00c9S_"], "")
    assert evaluate(spark, names.extract_country_code("value"), expected) == list(
        expected.values()
    )


def test_bigint_parsing_accepts_only_plain_numbers_in_range(spark):
    expected = {
        "12.0": 12,
        " 8.5 ": 9,
        "-8.5": -9,
        "0.4" + "9" * 60: 0,
        str(2**63 - 1): 2**63 - 1,
    }
    malformed = [
        f"{2**63 - 1}.5",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1\n",
        "\t1",
        " ",
        "",
        "1,000",
    ]
    parsed = evaluate(
        spark, csv_text.parse_value("value", "bigint"), [*expected, *malformed]
    )
    assert parsed == list(expected.values()) + [None] * len(malformed)


def test_date_parsing_accepts_only_valid_full_iso_dates(spark):
    malformed = [
        "2023-02-29",
        "2024-01",
        "2024-1-01",
        "2024-01-01T00",
        "0000-01-01",
        "01/02/2024",
    ]
    parsed = evaluate(
        spark, csv_text.parse_value("value", "date"), [" 2024-02-29 ", *malformed]
    )
    assert [str(day) for day in parsed] == ["2024-02-29"] + ["None"] * len(malformed)


FIELDS = st.text('a,"\r\n\\ \U0001f3b8', max_size=5)
FILES = st.lists(st.lists(FIELDS, min_size=1, max_size=4), max_size=4)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(FILES, min_size=10, max_size=20))
def test_csv_writer_output_round_trips(spark, files):
    def to_csv(rows):
        buffer = io.StringIO()
        csv.writer(buffer).writerows(rows)
        return buffer.getvalue()

    records = csv_text.split_records("value")
    well_quoted = F.forall(records, csv_text.is_well_quoted)
    fields = F.when(well_quoted, F.transform(records, csv_text.split_fields))
    assert evaluate(spark, fields, list(map(to_csv, files))) == files


def test_large_quoted_field_does_not_cause_stack_overflow(spark):
    field = 'say "hi",\n' * 200_000
    text = '1,"' + field.replace('"', '""') + '"\n'
    fields = F.transform(csv_text.split_records("value"), csv_text.split_fields)
    assert evaluate(spark, fields, [text]) == [[["1", field]]]
