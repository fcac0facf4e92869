"""Small synthetic input tables with a high rate of edge cases.

Values are sampled from small domains to produce duplicate keys, tied timestamps and time gaps at
boundary values. Some CSV files are deliberately malformed.
"""

from datetime import date, datetime, timedelta
from random import Random

from adcadence.sources import schemas

DAYS = [
    date(2024, 5, 27) + timedelta(offset)
    for offset in (*range(12), 14, 21, 27, 28, 30, 34)
]
LOAD_TIMESTAMPS = [
    datetime(2024, 5, 30),
    datetime(2024, 6, 1),
    datetime(2024, 6, 24),
    datetime(2024, 7, 2),
]
CODES = ["US", "US", "NA", "us", " US", "", "\u00e9"]
NAMES = [
    "Alto",
    "alto",
    "Alto ",
    "",
    "\u00e9",
    "e\u0301",
    "\uffee",
    "\U0001f3b8",
    'a,"b"\r\nc\\',
]
SPENDS = [
    "0",
    "0.004",
    "-0.005",
    "1.005",
    "2.5",
    "12.34",
    "12.34",
    "-7",
    "100",
    "950.555",
]
RATES = ["0", "0.5", "1.234567", "-1"]
COUNTS = [0, 1, 8, 50, 400, -5]
CAMPAIGN_NAMES = [
    "ad_network_2_iOS_US_Teens_Broad",
    "ad_network_2_iOS_NA_Teens_Broad_v2_\nb",
    "ad_network_2_Web_US_",
    "ad_network_2_Web_ZZ___x",
    "ad_network_2__US_All",
    "ad_network_2_iOS_us_All",
    "promo_US",
    "",
]
EVENT_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 58),
    datetime(2024, 3, 10, 1, 59, 58),
    datetime(2024, 4, 30, 23, 59, 58),
    datetime(2024, 5, 12, 23, 59, 58),
    datetime(2024, 6, 2, 12),
]
OFFSETS_US = [
    0,
    0,
    1,
    999,
    1_000,
    1_999_999,
    2_000_000,
    2_000_999,
    2_001_000,
    3_500_000,
]
OFFSETS_US += [10_000_000, 62_000_000, 1_862_000_000, 3_662_000_001]
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)
LAGS = [timedelta(seconds=2)] * 6 + [
    DAY,
    DAY + MICROSECOND,
    -DAY,
    -DAY - MICROSECOND,
    25 * DAY,
    20_000 * DAY,
]

VALID_CSV_VALUES = {
    "bigint": ["1", "2", "10", " 11 ", "12.0", "8.5", "-0.5", "", "0" * 45 + "3"],
    "decimal(18,2)": ["1.005", "-2.675", " 3", "0", ""],
    "date": ["2024-05-27", " 2024-05-28 ", "2024-02-29", ""],
    "string": [*NAMES, "NA", " ", "x_US_y", "Country", "\n\n", '"'],
}
INVALID_NUMBERS = ["1e3", "+1", ".5", "5.", " ", "9" * 19 + ".5", "1\n", "\u0661"]
INVALID_CSV_VALUES = [*INVALID_NUMBERS, "2023-02-29", "2024-1-01"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table, keyed by table name."""
    rng = Random(seed)

    def generate_rows(count, *domains, timestamp_fn=None):
        rows = [
            tuple(
                None if rng.random() < 0.07 else rng.choice(values)
                for values in domains
            )
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 6)
        return [(*row, timestamp_fn(row)) for row in rows] if timestamp_fn else rows

    def sample_loaded_at(_):
        return rng.choice(LOAD_TIMESTAMPS)

    def sample_received_at(row):
        has_valid_event_time = row[-1] and row[-1].year > 1
        return (row[-1] if has_valid_event_time else EVENT_TIMESTAMPS[-1]) + rng.choice(
            LAGS
        )

    campaigns = [1, 1, 2, 3]
    countries = [10, 10, 20, 99]
    states = [11, 12, 13, 98]
    country_day = (DAYS, campaigns, countries)
    metrics = (SPENDS, COUNTS, COUNTS)
    user_ids = [1] * 8 + list(range(2, 16))
    event_ids = range(30)
    event_times = [
        timestamp + offset * MICROSECOND
        for timestamp in EVENT_TIMESTAMPS
        for offset in OFFSETS_US
    ]
    location_types = ["Country", "Country", "State", "state", "Canton"]
    instruments = ["guitar", "guitar", "Guitar", "piano"]
    return {
        schemas.CAMPAIGN_UPDATES: generate_rows(
            14, [1, 1, 2, 4, 5, 6], DAYS, NAMES, timestamp_fn=sample_loaded_at
        ),
        schemas.GEO_DICTIONARY: generate_rows(
            10, [10, 11, 12, 13, 20], CODES, [*NAMES, "NO_STATE"], location_types
        ),
        schemas.COUNTRY_REPORT: [
            *generate_rows(200, *country_day, *metrics, timestamp_fn=sample_loaded_at),
            (None, 7, 10, 1, 1, 1, LOAD_TIMESTAMPS[0]),
        ],
        schemas.STATE_REPORT: generate_rows(
            200, *country_day, states, *metrics, timestamp_fn=sample_loaded_at
        ),
        schemas.NETWORK2_REPORT: generate_rows(
            90, campaigns, CAMPAIGN_NAMES, DAYS, *metrics, timestamp_fn=sample_loaded_at
        ),
        schemas.FX_RATES: generate_rows(30, DAYS[2:8], CODES, ["AAA", "BBB"], RATES),
        schemas.LOGINS: generate_rows(
            40, user_ids[:-2], CODES, event_times[::9], timestamp_fn=sample_received_at
        ),
        schemas.PLAYS: generate_rows(
            320,
            event_ids,
            user_ids,
            NAMES,
            event_times,
            timestamp_fn=sample_received_at,
        ),
        schemas.CHALLENGES: generate_rows(
            240,
            event_ids,
            user_ids,
            NAMES,
            instruments,
            event_times,
            timestamp_fn=sample_received_at,
        ),
        schemas.FEED_FILES: _generate_feed_files(rng),
        schemas.SPEND_EXPERIMENT: generate_rows(
            90,
            [1, 2],
            CODES,
            DAYS,
            SPENDS,
            SPENDS,
            COUNTS,
            timestamp_fn=sample_loaded_at,
        ),
    }


def _generate_feed_files(rng: Random) -> list[tuple]:
    files = [
        (feed, _generate_csv_text(rng, feed))
        for feed in schemas.AD_FEEDS
        for _ in range(10)
    ]
    files += rng.sample(files, 8)
    files += [("net3_report", files[0][1]), (schemas.NETWORK2_REPORT, ""), ("", "\n")]
    return [
        (
            file_id,
            feed,
            f"{feed}_{file_id % 5}.csv",
            rng.choice(LOAD_TIMESTAMPS),
            content,
        )
        for file_id, (feed, content) in enumerate(files)
    ]


def _generate_csv_text(rng: Random, feed: str) -> str:
    column_types = schemas.get_csv_columns(feed)
    header = rng.sample(list(column_types), len(column_types))

    def sample_value(column):
        return rng.choice(
            INVALID_CSV_VALUES
            if rng.random() < 0.02
            else VALID_CSV_VALUES[column_types[column]]
        )

    def format_field(text):
        needs_quotes = any(char in text for char in ',"\r\n') or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def corrupt_line(line):
        return rng.choice([line + ",", line + '"', '"' + line, line.rpartition(",")[0]])

    records = [list(map(sample_value, header)) for _ in range(rng.randrange(6))]
    lines = [",".join(map(format_field, record)) for record in [header, *records]]
    lines = [corrupt_line(line) if rng.random() < 0.07 else line for line in lines]
    line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
    return (
        rng.choice(["", "\ufeff", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
