"""Test that the parity-sketch Jaccard join exactly matches a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adcadence.llm import jaccard_join as module
from adcadence.llm import linking
from adcadence.llm.jaccard_join import drop_near_duplicates, jaccard_join, sketch_blocks
from adcadence.llm.jobs import near_duplicate_documents
from adcadence.llm.words import between_spaces, shingle_sets, split_words
from tests.llm.corpus import (
    make_corpus_df,
    generate_words,
    replace_words,
    read_sample_rows,
    text,
)
from tests.support import collect_sorted_rows


def shingles(document: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (document or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(
    docs: list[tuple], threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    shingles_by_id = {doc_id: shingles(document, width) for doc_id, document in docs}
    component_ids, degrees = {
        doc_id: doc_id for doc_id in shingles_by_id
    }, dict.fromkeys(shingles_by_id, 0)
    for left, right in combinations(shingles_by_id, 2):
        overlap = len(shingles_by_id[left] & shingles_by_id[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles_by_id[left]) + len(shingles_by_id[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            min_label, max_label = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return sorted(
        (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles_by_id
    )


def make_near_duplicate_documents() -> list[tuple]:
    """Build a loose near-duplicate cluster, a chain of overlapping texts, prefixes and boilerplate."""
    rng = random.Random(1)
    base = generate_words(1, 120)
    chain = generate_words(2, 400)
    footer = generate_words(3, 30)
    texts = [
        text(replace_words(base, rng.sample(range(120), n % 4), f"v{n}_"))
        for n in range(90)
    ]
    texts += [text(chain[start : start + 60]) for start in range(0, 340, 7)]
    texts += [text(generate_words(4, length)) for length in range(1, 70)]
    texts += [text(generate_words(f"own{n}", n % 12), footer) for n in range(40)]
    rng.shuffle(texts)
    return [(index - 50, document) for index, document in enumerate(texts)]


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (40, 2)])
def test_clusters_split_across_tiles_match_brute_force(
    spark, monkeypatch, percent, width
):
    monkeypatch.setattr(module, "PART_DOCUMENTS", 16)
    docs = make_near_duplicate_documents()
    docs_df = make_corpus_df(spark, "documents", docs)
    expected = brute_force_jaccard_join(docs, percent, width)
    assert collect_sorted_rows(jaccard_join(docs_df, percent, width)) == expected
    deduplicated_df = drop_near_duplicates(docs_df, percent, width)
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(row[2],) for row in expected}
    )


def test_dense_cluster_is_linked_without_tile_verification(spark, monkeypatch):
    monkeypatch.setattr(linking, "_verify_tile", None)
    docs = [
        (doc_id, text(generate_words(1, 200), [f"visit{doc_id % 2500}"]))
        for doc_id in range(3000)
    ]
    result_df = jaccard_join(make_corpus_df(spark, "documents", docs))
    assert collect_sorted_rows(result_df) == [
        (doc_id, 197, 0, 2999) for doc_id in range(3000)
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_jaccard_join(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(near_duplicate_documents(spark, sample_dir)) == expected


@given(st.integers(1, 300), st.integers(5, 100), st.floats(0, 1), st.integers())
@settings(deadline=None, max_examples=300)
def test_shared_blocking_keys_exceed_slack_at_threshold(
    overlap, threshold_percent, split_fraction, seed
):
    num_unshared = overlap * 100 // threshold_percent - overlap
    words = [f"{seed}_{index}" for index in range(overlap + num_unshared)]
    split_index = int(split_fraction * num_unshared)
    texts = pa.array([text(words[: overlap + split_index]), text(words[split_index:])])
    unigram_sets = shingle_sets(split_words(texts, between_spaces), 1)
    doc_indices, keys, slack = sketch_blocks(*unigram_sets, threshold_percent)
    shared_keys = np.intersect1d(keys[doc_indices == 0], keys[doc_indices == 1])
    assert (
        np.bincount(shared_keys & 1, minlength=2) > slack.max(axis=0).clip(min=0)
    ).any()


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(5, 150_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, "Ab\x0bcd"),
        (5, "aB  CD"),
        (6, "É"),
        (7, "é"),
        (8, "a b c d e f g"),
        (9, "a b c d e f g h"),
        (10, "a " * 50),
        (11, "a a a a a"),
        (12, text(long_doc_words)),
        (13, text(long_doc_words[5000:])),
        (14, "twice"),
        (14, "twice"),
        (14, "lesser"),
        (15, "twice"),
        (None, "twice"),
    ]
    assert collect_sorted_rows(
        jaccard_join(make_corpus_df(spark, "documents", docs))
    ) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 1),
        (5, 1, 4, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 3, 8, 1),
        (9, 4, 8, 1),
        (10, 1, 10, 1),
        (11, 1, 10, 1),
        (12, 149_996, 12, 1),
        (13, 144_996, 12, 1),
        (14, 1, 14, 1),
        (15, 1, 14, 1),
        (None, 1, None, 0),
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(2, "same"), (1, "same"), (1, "same"), (3, None), (4, None), (None, "same")]
    docs_df = make_corpus_df(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "place") == [
        (doc_id, "place") for doc_id in (1, 3, 4, None)
    ]
