"""A two-level index of captures by URL key.

Each line holds a key and a JSON entry. Lines are sorted and gzipped in blocks, with many blocks per
shard file. A sparse index in each shard's footer stores the key range and byte range of every
block, and a shard manifest stores the key range and footer location of every shard. Lookups use
binary search to locate shards, blocks and lines, and read only the candidate blocks. The captures
of a hot key can span multiple shards.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.llm.batches import map_rows
from adcadence.llm.files import GzipMemberReader, GzipMemberWriter

BLOCK_LINES = 1000
SHARD_BLOCKS = 10_000
MAX_SHARDS = 200_000
# Truncate keys to this many characters in the sparse indexes to bound their size.
_KEY_PREFIX_LENGTH = 200
_SHARD_SCHEMA = "first string, last string, file string, offset long, length long"


def write_index(
    entries_df: DataFrame, folder: str, block_lines: int = BLOCK_LINES
) -> None:
    """Write an index of the ``key`` and ``entry`` string columns to a new folder."""
    sorted_df = entries_df.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    manifest_df = map_rows(
        sorted_df.select("key", "entry"),
        partial(_write, folder, block_lines),
        _SHARD_SCHEMA,
    )
    manifest_df.write.parquet(f"{folder}/shards")


def search_index(keys: DataFrame, folder: str, as_prefix: bool = False) -> DataFrame:
    """Return every ``entry`` matching each distinct ``key``, by prefix if ``as_prefix`` is set."""
    manifest_df = keys.sparkSession.read.schema(_SHARD_SCHEMA).parquet(
        f"{folder}/shards"
    )
    shards = sorted(map(tuple, manifest_df.limit(MAX_SHARDS + 1).collect()))
    if len(shards) > MAX_SHARDS:
        raise ValueError(f"{folder} has more than {MAX_SHARDS} shards")

    @F.arrow_udf("array<int>")
    def find_shards(wanted: pa.Array) -> pa.Array:
        shard_ids = [
            list(_find_candidate_ranges(shards, key, as_prefix))
            for key in wanted.to_pylist()
        ]
        return pa.array(shard_ids, pa.list_(pa.int32()))

    shard_keys_df = keys.select(
        F.explode(find_shards("key")).alias("shard"), "key"
    ).distinct()
    sorted_df = shard_keys_df.repartitionById(
        max(1, len(shards)), "shard"
    ).sortWithinPartitions("key")
    return map_rows(
        sorted_df, partial(_search_shards, folder, shards, as_prefix), "entry string"
    )


def _write(folder: str, block_lines: int, lines: Iterator[tuple]) -> Iterator[tuple]:
    blocks = iter(lambda: list(islice(lines, block_lines)), [])
    for _, shard_blocks in groupby(
        enumerate(blocks), lambda pair: pair[0] // SHARD_BLOCKS
    ):
        writer = GzipMemberWriter(folder)
        sparse_index = []
        for _, block in shard_blocks:
            byte_range = writer.add(_encode_json_lines(block))
            sparse_index.append(
                (
                    block[0][0][:_KEY_PREFIX_LENGTH],
                    block[-1][0][:_KEY_PREFIX_LENGTH],
                    *byte_range,
                )
            )
        byte_range = writer.add(_encode_json_lines(sparse_index))
        yield sparse_index[0][0], sparse_index[-1][1], writer.publish(
            ".idx.gz"
        ), *byte_range


def _search_shards(
    folder: str, shards: list[tuple], as_prefix: bool, wanted: Iterator[tuple]
) -> Iterator[tuple]:
    with GzipMemberReader(folder) as reader:
        for shard_id, keys in groupby(wanted, itemgetter(0)):
            file_name, *byte_range = shards[shard_id][2:]
            sparse_index, cached_block_id, lines = (
                _decode_json_lines(reader.read(file_name, *byte_range)),
                None,
                [],
            )
            for _, key in keys:
                for block_id in _find_candidate_ranges(sparse_index, key, as_prefix):
                    if block_id != cached_block_id:
                        cached_block_id, lines = block_id, _decode_json_lines(
                            reader.read(file_name, *sparse_index[block_id][2:])
                        )
                    for line_idx in _bisect_range(
                        lines, key, len(key) if as_prefix else None, 0
                    ):
                        yield (lines[line_idx][1],)


def _find_candidate_ranges(
    sparse_index: Sequence[Sequence], key: str, as_prefix: bool
) -> range:
    """Return the indices of the key ranges that may contain a match."""
    key = key[:_KEY_PREFIX_LENGTH]
    return _bisect_range(sparse_index, key, len(key) if as_prefix else None, 1)


def _bisect_range(
    rows: Sequence[Sequence], key: str, prefix_len: int | None, end_field: int
) -> range:
    """Binary search sorted rows for those whose key range contains ``key``.

    A row's range runs from field 0 to field ``end_field``, both truncated to ``prefix_len``.
    """
    return range(
        bisect_left(rows, key, key=lambda row: row[end_field][:prefix_len]),
        bisect_right(rows, key, key=lambda row: row[0][:prefix_len]),
    )


def _encode_json_lines(rows: list[tuple]) -> bytes:
    return "".join(json.dumps(row) + "\n" for row in rows).encode()


def _decode_json_lines(content: bytes) -> list[list]:
    return json.loads(b"[" + b",".join(content.splitlines()) + b"]")
