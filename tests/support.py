"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adcadence import plain_sql
from adcadence.sources.schemas import COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def make_datetime(time: str, day: str = "2024-01-01") -> datetime:
    return datetime.fromisoformat(f"{day} {time}")


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an input table from tuples; dates, timestamps and decimals may be given as strings."""
    columns = {}
    for index, (column, dtype) in enumerate(COLUMNS[name].items()):
        values = [None if row[index] is None else str(row[index]) for row in rows]
        columns[column] = pa.array(values, pa.string()).cast(_ARROW_TYPES[dtype])
    return pa.table(columns)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land_files(data_dir: Path, tables: dict[str, list[tuple]], batch_name: str) -> str:
    """Add one Parquet file to each table's landing directory."""
    for name in COLUMNS:
        landing_dir = data_dir / f"{name}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            landing_dir / f"{batch_name}.parquet",
        )
    return str(data_dir)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    return create_duckdb_connection(data_dir).sql(
        plain_sql.build_standalone_sql(statement)
    )


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement).fetchall()


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and comparing floats within a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    assert df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark, settings: dict[str, str]):
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding error doesn't affect the order."""
    rows = list(map(tuple, rows))
    is_float = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(
        rows,
        key=lambda row: [(row[index] is None, row[index]) for index in column_order],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
