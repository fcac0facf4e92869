"""Test that decontamination detects passages with substituted words and keeps clean documents."""

import random
import re
from itertools import combinations

import pytest

from adcadence.llm import decontamination
from adcadence.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from adcadence.llm.jobs import benchmark_overlaps
from tests.llm.corpus import (
    make_corpus_df,
    generate_words,
    replace_words,
    read_sample_rows,
    text,
)
from tests.support import collect_sorted_rows


def is_hit(length: int, substituted_positions: tuple[int, ...]) -> bool:
    return any(
        all(
            bit == "0" or start + offset not in substituted_positions
            for offset, bit in enumerate(mask)
        )
        for mask in MatchConfig().masks
        for start in range(length - len(mask) + 1)
    )


def brute_force_overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    min_matches = min(12, -(-len(item_words) * 4 // 5))
    word_by_position = dict(enumerate(doc_words))
    for shift in range(-len(item_words), len(doc_words)):
        match_positions = [
            i
            for i, word in enumerate(item_words)
            if word == word_by_position.get(i + shift)
        ]
        if any(
            last - first < 16
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
        ):
            return True
    return False


def test_default_masks_tolerate_substitutions():
    assert all(is_hit(14, positions) for positions in combinations(range(14), 2))
    hits = [is_hit(16, positions) for positions in combinations(range(16), 4)]
    assert sum(hits) / len(hits) > 0.98


@pytest.mark.parametrize("sieve_bits", [1 << 28, 64])
def test_substituted_items_match_brute_force_regardless_of_prefilter_size(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(1)
    items = [
        generate_words(f"item{n}", rng.choice([9, 14, 20, 40, 150])) for n in range(150)
    ]
    docs = []
    for item_id, item in enumerate(items):
        positions = rng.sample(range(len(item)), len(item) * (item_id % 6) // 10)
        docs.append(
            generate_words(item_id, item_id)
            + replace_words(item, positions)
            + generate_words(f"end{item_id}", 9)
        )
    result_df = find_contamination(
        make_corpus_df(spark, "documents", list(enumerate(map(text, docs)))),
        make_corpus_df(spark, "benchmark", list(enumerate(map(text, items)))),
    )
    pairs = {
        (row.doc_id, overlap.item_id)
        for row in result_df.collect()
        for overlap in row.overlaps
    }
    expected = {(n, n) for n in range(150) if brute_force_overlaps(docs[n], items[n])}
    assert pairs <= expected and 0.98 * len(expected) <= len(pairs) < 120


def test_flags_all_sample_documents_sharing_a_12_gram_with_benchmark(spark, sample_dir):
    def extract_ngrams(document: str, length: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", document.lower())
        return set(zip(*(words[offset:] for offset in range(length))))

    items = [item for (item,) in read_sample_rows(sample_dir, "benchmark", "text")]
    docs = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    overlapping_ids = {}
    for length in (6, 12):
        benchmark_ngrams = set().union(
            *(extract_ngrams(item, length) for item in items)
        )
        overlapping_ids[length] = {
            doc_id
            for doc_id, document in docs
            if extract_ngrams(document, length) & benchmark_ngrams
        }
    rows = benchmark_overlaps(spark, sample_dir).collect()
    assert len(rows) == len(docs)
    assert (
        set()
        < overlapping_ids[12]
        <= {row.doc_id for row in rows if row.contaminated}
        <= overlapping_ids[6]
    )


def test_handles_edge_case_rows(spark):
    item = generate_words("item", 200, "abcdé")
    filler = text(generate_words("filler", 100_000))
    uppercase_item = ",\n".join(item).upper()
    items = [
        (1, text(item)),
        (1, text(item)),
        (2, "too short to tell"),
        (3, None),
        (4, ""),
    ]
    rows = [
        (1, f"😀 {uppercase_item}!"),
        (1, f"😀 {uppercase_item}!"),
        (1, "same id, other text"),
        (2, f"{filler} {text(item[60:72])}"),
        (3, text(item[:11])),
        (4, text(item[11:22])),
        (5, "too short to tell"),
        (6, None),
        (None, text(item[:12])),
    ]
    docs_df = make_corpus_df(spark, "documents", rows)
    benchmark_df = make_corpus_df(spark, "benchmark", items)
    overlaps_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "inline(overlaps)"
    )
    assert collect_sorted_rows(overlaps_df) == [
        *[(1, 1, 2, 2 + len(uppercase_item))] * 2,
        (2, 1, len(filler) + 1, len(rows[3][1])),
        (None, 1, 0, len(rows[-1][1])),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (3,), (4,), (5,), (6,)]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
