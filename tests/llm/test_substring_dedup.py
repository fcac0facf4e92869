"""Tests that long duplicates are removed at any offset, keeping short ones and first occurrences."""

import random
from string import ascii_lowercase, digits

import numpy as np

from adcadence.llm.jobs import deduplicated_passages
from adcadence.llm.substring_dedup import (
    EDGE_WORDS,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import make_corpus_df, generate_words, read_sample_rows, text


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.random.default_rng(1).integers(0, 256, 100).astype(np.uint8)
    expected = 0
    for byte, actual in zip(data, gear_hashes(data)):
        expected = ((expected << 1) + int(gear_hashes(np.array([byte]))[0])) & 0xFFFF
        assert actual == expected


def test_removes_fifty_word_duplicates_and_keeps_short_ones(spark):
    rng, docs = random.Random(1), []
    for index in range(300):
        alphabet = rng.choice([ascii_lowercase, "aeéß😀"])
        passage = generate_words(
            f"passage{index}", 50 if index % 2 else 49 - EDGE_WORDS, alphabet
        )
        for doc_id in index, 1000 + index:
            padding = (
                generate_words(f"{side}{doc_id}", rng.randint(0, 40), digits)
                for side in "ab"
            )
            docs.append((doc_id, next(padding), passage, next(padding)))
    docs_df = make_corpus_df(
        spark, "documents", [(doc_id, text(*parts)) for doc_id, *parts in docs]
    )
    words_by_id = {
        row.doc_id: row.text.split()
        for row in remove_repeated_passages(docs_df).collect()
    }
    for doc_id, prefix, passage, suffix in docs:
        remaining_words = words_by_id[doc_id]
        if doc_id < 1000 or len(passage) < 50:
            assert remaining_words == prefix + passage + suffix
        else:
            assert [
                word for word in remaining_words if word.isdigit()
            ] == prefix + suffix
            assert len(remaining_words) <= len(prefix + suffix) + EDGE_WORDS


def test_sample_duplicates_are_within_brute_force_bounds(spark, sample_dir):
    docs = sorted(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows_by_id = {
        row.doc_id: row for row in deduplicated_passages(spark, sample_dir).collect()
    }
    duplicate_ids = {}
    for length in 50, 50 - EDGE_WORDS:
        first_seen, duplicate_ids[length] = {}, set()
        for doc_id, document in docs:
            words = document.split()
            for pos in range(len(words) - length + 1):
                source_id, start = first_seen.setdefault(
                    hash(tuple(words[pos : pos + length])), (doc_id, pos)
                )
                if source_id != doc_id or start + length <= pos:
                    duplicate_ids[length].add(doc_id)
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.has_repeats}
    assert set() < duplicate_ids[50] <= flagged_ids <= duplicate_ids[50 - EDGE_WORDS]
    for doc_id, document in docs:
        row = rows_by_id[doc_id]
        assert len(row.text.encode()) + row.removed_bytes == len(document.encode())


def test_deduplicates_edge_case_documents(spark):
    passage = text(generate_words(1, 80))
    long_text = text(generate_words(2, 100_000))
    cjk_text = "".join(generate_words(3, 30, "日本語中文字漢"))
    repeated_passage = text(generate_words(4, 200))
    docs = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, passage),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text),
        (7, cjk_text),
        (8, cjk_text),
        (9, f"{repeated_passage} between {repeated_passage}"),
        (10, "la " * 1000),
    ]
    rows = remove_repeated_passages(make_corpus_df(spark, "documents", docs)).collect()
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(texts)
    first, second = texts.pop(9).split(" between ")
    assert first == repeated_passage and len(second.split()) <= EDGE_WORDS
    assert 50 - EDGE_WORDS <= len(texts.pop(10).split()) < 100
    unchanged = {None: passage, 1: passage, 3: None, 5: long_text, 7: cjk_text}
    assert texts == unchanged | dict.fromkeys([2, 4, 6, 8], "")
