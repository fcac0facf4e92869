"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from adcadence import plain_sql

_LONG, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "toxic": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "id key row count place payload start end digest spans score kind toxic host path verdict "
    "text_hash component_id found removed ids owner salt"
).split()


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow corpus table from tuples, filling omitted trailing columns with nulls."""
    records = [dict(zip(SCHEMAS[table_name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name]))


def make_corpus_df(spark, table_name: str, rows: list[tuple]):
    """Build a corpus DataFrame with extra columns from ``CONFLICTING_COLUMNS``."""
    table = make_arrow_table(table_name, rows)
    for column in CONFLICTING_COLUMNS:
        if column not in table.column_names:
            table = table.append_column(column, pa.array([column] * len(table), _TEXT))
    return spark.createDataFrame(table).coalesce(3)


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_duckdb_query(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(plain_sql.build_standalone_sql(query))


def generate_words(
    seed: int | str, count: int, alphabet: str = "bdfgklmnprstaeiouéß"
) -> list[str]:
    """Generate random words; different seeds are unlikely to share any word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], positions, prefix: str = "x") -> list[str]:
    """Return a copy of ``words`` with placeholder tokens at the given positions."""
    return [
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(words)
    ]
