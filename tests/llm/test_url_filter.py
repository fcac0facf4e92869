"""Tests that each URL gets the verdict of its longest matching rule."""

import random

from pyspark.sql import functions as F

from adcadence.llm.jobs import url_verdicts
from adcadence.llm.url_filter import apply_url_rules
from tests.llm.corpus import make_corpus_df, run_duckdb_query, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows, spark_settings

RULE_SCHEMA = "host string, path string, verdict string"


def test_sample_matches_sql(spark, sample_dir):
    expected = run_duckdb_query(sample_dir, "url_verdicts").fetchall()
    assert_same_rows(collect_sorted_rows(url_verdicts(spark, sample_dir)), expected)


def test_handles_edge_case_urls(spark, tmp_path):
    cases = {
        "http://WWW.Example.com/en/?b": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#x/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\n://a.com/": ("É.net", "/fr/\n://a.com/", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://"
        + "a." * 5000
        + "net/es/": ("a." * 5000 + "net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    corpus_dir = write_corpus(tmp_path, pages=pages)
    expected = [(page_id, *cases[url]) for page_id, url in pages]
    assert_same_rows(collect_sorted_rows(url_verdicts(spark, corpus_dir)), expected)
    assert_same_rows(run_duckdb_query(corpus_dir, "url_verdicts").fetchall(), expected)


def test_nested_rules_apply_across_range_partitions(spark):
    rng = random.Random(1)

    def generate_location(max_labels: int, max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/x", "/xy", "/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_location(3, 2), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    locations = [generate_location(4, 3) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(locations):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matches, default=("review", None))
        expected.append((page_id, host, path, rule, verdict))
    pages_df = make_corpus_df(
        spark, "pages", [(n, f"http://{h}{p}") for n, (h, p) in enumerate(locations)]
    )
    rules_df = spark.createDataFrame(
        [*rules, (None, "/", "block"), ("a", "/x/x/x", None)], RULE_SCHEMA
    )
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert (
            collect_sorted_rows(apply_url_rules(pages_df, rules_df, default="review"))
            == expected
        )


def test_skewed_host_is_distributed_across_partitions(spark):
    pages_df = make_corpus_df(
        spark, "pages", [(page_id, "http://hot.com/") for page_id in range(4000)]
    )
    verdicts_df = apply_url_rules(
        pages_df, spark.createDataFrame([("com", None, "block")], RULE_SCHEMA)
    )
    partition_counts = (
        verdicts_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"}
    assert (
        len(partition_counts) == 4
        and max(row["count"] for row in partition_counts) < 1600
    )
