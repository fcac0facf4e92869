"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so each rule covers one key
interval and any two intervals are nested or disjoint. URLs and rules are range-partitioned on the
same bounds and sorted together. Each partition is matched in one pass with a stack of active hosts.
Neither side is broadcast, and salting spreads the URLs of a hot host across many partitions.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.llm.urls import ascii_lower, host_key, extract_host, extract_path
from adcadence.operators.frames import union_by_name

ALLOW, BLOCK = "allow", "block"
SAMPLES_PER_RANGE = 32
_MAX_BOUND_LENGTH = 256

Bound = tuple[str, int]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest ``rule`` (host plus path) wins;
    ties go to the longer host, then to ``BLOCK``. Unmatched URLs get the ``default`` verdict.

    A URL that is null or has no ``://`` has an empty host and path. The host includes the port.
    Rules without a host or verdict are ignored, and a null path is treated as empty. Duplicate rows
    and rows with a null ID are preserved, other columns are ignored, and empty input is supported.
    """
    url = F.col("url")
    urls = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.xxhash64("page_id", url).alias("salt"),
    )
    rules = rules.select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IS NOT NULL")
    key = host_key(F.col("host"))
    bounds = _sample_range_bounds(urls.withColumn("key", key))

    @F.arrow_udf("array<int>")
    def assign_partitions(keys: pa.Array, salts: pa.Array) -> pa.Array:
        partition_ids = map(
            partial(_find_range_partitions, bounds), keys.to_pylist(), salts.to_pylist()
        )
        return pa.array(partition_ids, pa.list_(pa.int32()))

    sorted_df = (
        union_by_name([urls, rules])
        .withColumn("key", key)
        .withColumn("range", F.explode(assign_partitions("key", "salt")))
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", F.col("verdict").isNull())
        .select("page_id", "key", "host", "path", "verdict")
    )
    id_type = dict(urls.dtypes)["page_id"]
    schema = f"page_id {id_type}, host string, path string, rule string, verdict string"
    return sorted_df.mapInArrow(partial(_match_sorted_batches, default), schema)


def _sample_range_bounds(urls: DataFrame) -> list[Bound]:
    """Sample bounds for roughly balanced range partitions; the bounds do not affect verdicts."""
    num_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = urls.select(F.substring("key", 1, _MAX_BOUND_LENGTH), "salt")
    sample = (
        keys.orderBy(F.xxhash64("salt"))
        .limit(num_partitions * SAMPLES_PER_RANGE)
        .collect()
    )
    return sorted(map(tuple, sample))[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _find_range_partitions(
    bounds: list[Bound], key: str, salt: int | None
) -> list[int]:
    """Return a URL's partition or, for a rule (no salt), every partition its interval overlaps."""
    if salt is not None:
        return [bisect_left(bounds, (key, salt))]
    # Every key ends in ".", so the next character, "/", gives the interval's upper bound.
    return list(
        range(bisect_left(bounds, (key,)), bisect_left(bounds, (key[:-1] + "/",)) + 1)
    )


class _HostRules:
    """Rule verdicts for one host, indexed by path prefix."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.verdicts: dict[str, str] = {}
        self.lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        existing = self.verdicts.get(path, verdict)
        self.verdicts[path] = (
            BLOCK if BLOCK in (existing, verdict) else max(existing, verdict)
        )
        self.lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        for length in self.lengths:
            if path[:length] in self.verdicts:
                yield self.host + path[:length], self.verdicts[path[:length]]


def _match_sorted_batches(
    default: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    host_stack: list[_HostRules] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, host, path, verdict in zip(
            *(column.to_pylist() for column in batch.columns[1:])
        ):
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if verdict is None:
                matches = (
                    match
                    for entry in reversed(host_stack)
                    for match in entry.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, default)
                )
                rules.append(rule)
                verdicts.append(verdict)
                continue
            if not host_stack or host_stack[-1].key != key:
                host_stack.append(_HostRules(key, host))
            host_stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls_with_rule = urls.append_column("rule", pa.array(rules, pa.string()))
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))
