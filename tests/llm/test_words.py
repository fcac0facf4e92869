"""Tests that the vectorised array helpers match pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adcadence.llm.arrays import label_components
from adcadence.llm.batches import iter_slices
from adcadence.llm.words import (
    between_spaces,
    letters_and_digits,
    shingle_sets,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x0b\x00\xa0é😀", max_size=40), min_size=1, max_size=6
)


def decode_words(words) -> list[str]:
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(TEXTS)
@settings(deadline=None)
def test_words_hashes_and_offsets_match_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], between_spaces)
    matches_by_text = [
        list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")) for text in texts
    ]
    expected = [match for matches in matches_by_text for match in matches]
    assert decode_words(words) == [match[0] for match in expected]
    assert words.counts.tolist() == list(map(len, matches_by_text))
    assert words.code_points(words.ends, words.owners()).tolist() == [
        m.end() for m in expected
    ]
    word_hash_pairs = set(zip(decode_words(words), words.hashes()))
    assert (
        len(word_hash_pairs)
        == len(set(decode_words(words)))
        == len(set(words.hashes()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts):
    _, sizes = shingle_sets(
        split_words(pa.array(texts, pa.string()), between_spaces), 3
    )
    for text, size in zip(texts, sizes):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert size == (len(set(zip(words, words[1:], words[2:]))) or bool(words))


def test_splits_on_punctuation_and_between_cjk_characters():
    words = split_words(pa.array(["It's 42—naïve, 日本語ok"]), letters_and_digits)
    assert decode_words(words) == ["It", "s", "42", "naïve", "日", "本", "語", "ok"]


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
@settings(deadline=None)
def test_connected_components_are_labelled_by_min_node_id(edges):
    expected = list(range(20))
    for left, right in edges:
        low, high = sorted([expected[left], expected[right]])
        expected = [low if label == high else label for label in expected]
    assert (
        label_components(20, *np.array(edges, int).reshape(-1, 2).T).tolist()
        == expected
    )


def test_slices_cover_all_rows_and_split_after_oversized_row():
    texts = pa.array(["aa", None, "b" * 50, "c", "d"])
    assert [(chunk.start, chunk.stop) for chunk in iter_slices(texts, 10)] == [
        (0, 3),
        (3, 5),
    ]
    assert list(iter_slices(texts[:0])) == []
