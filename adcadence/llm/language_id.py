"""Span-level language identification.

Each word's script determines its candidate languages, which are scored by Naive Bayes over the
word's byte n-grams. Viterbi decoding then picks the best sequence of languages, with a penalty for
each switch, so that a new span requires evidence from several words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import array_index_of
from adcadence.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
)
from adcadence.llm.batches import map_texts, make_text_udf
from adcadence.llm.words import COMBINING, GAP, Words, split_words

UNDETERMINED = "und"
MAX_LANGUAGES = 256
GRAM_BITS = 17
GRAM_ORDERS = 5
# Minimum fraction of a language's words that must use a script for it to count as supported.
MIN_SCRIPT_SHARE = 0.01
# Maximum penalty, in nats, that one word can give a language that supports its script.
MAX_WORD_EVIDENCE = 6.0

# Unicode script names. Letters from all other scripts share one fallback category.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi Gujarati Oriya "
    "Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic "
    "Khmer Mongolian Hiragana Katakana Han"
).split()
_LETTER_PATTERN = regex.compile(
    r"(?=\p{L})(?:"
    + "|".join(rf"(\p{{Script_Extensions={name}}})" for name in SCRIPTS)
    + "|(.))"
)
_MARK_PATTERN = regex.compile(r"\p{M}")
_NUM_GRAM_BUCKETS = 1 << GRAM_BITS
_NUM_FEATURES = _NUM_GRAM_BUCKETS + len(SCRIPTS) + 2
_EXCLUDED_SCORE = -1e3
_SPAN_TYPE = "struct<lang: string, start: long, end: long>"
_RESULT_TYPE = f"struct<lang: string, score: double, spans: array<{_SPAN_TYPE}>>"


@dataclass
class LanguageModel:
    """Hashed n-gram log-probabilities and supported scripts for each language."""

    languages: list[str]
    gram_scores: np.ndarray
    scripts: np.ndarray
    switch_penalty: float

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``spans`` for each text.

        Each span has a ``lang`` and code point offsets for the ``start`` of its first word and the
        ``end`` of its last. The top-level ``lang`` is the language with the most words, with ties
        broken by name. ``score`` is its fraction of the words times its probability given those
        words. The result is ``und`` with score 0 if the text is null or has no letters, or if the
        model had no training data.
        """
        return make_text_udf(self._identify, _RESULT_TYPE, 1 << 21)(text)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        unique_idx, inverse = _factorize(words.hashes())
        scores = self._word_scores(words, unique_idx)
        path = viterbi_decode(scores, inverse, words.counts, self.switch_penalty)

        text_idx = words.owners()
        num_langs = len(self.languages)
        votes = np.bincount(
            text_idx * num_langs + path, minlength=len(texts) * num_langs
        ).reshape(-1, num_langs)
        top_lang = votes.argmax(axis=1)
        is_top = path == top_lang[text_idx]
        totals = [
            np.bincount(text_idx[is_top], lang_scores[inverse[is_top]], len(texts))
            for lang_scores in scores.T
        ]
        odds = np.exp(totals - np.max(totals, axis=0))
        confidence = odds[top_lang, np.arange(len(texts))] / odds.sum(axis=0)
        confidence *= self.languages != [UNDETERMINED]
        lang_names = pa.array([*self.languages, UNDETERMINED])
        columns = {
            "lang": lang_names.take(np.where(words.counts > 0, top_lang, num_langs)),
            "score": confidence * votes.max(axis=1) / words.counts.clip(min=1),
            "spans": _build_spans(words, text_idx, path, lang_names),
        }
        return pa.record_batch(columns).to_struct_array()

    def _word_scores(self, words: Words, indices: np.ndarray) -> np.ndarray:
        """Score the selected words in each language, relative to each word's best score."""
        ngrams, word_idx = _hash_ngrams(words, indices)
        totals = [
            np.bincount(word_idx, lang_scores[ngrams], len(indices))
            for lang_scores in self.gram_scores
        ]
        is_candidate = self.scripts[:, words.kinds[indices]].T
        scores = np.where(is_candidate, np.transpose(totals) / GRAM_ORDERS, -np.inf)
        relative_scores = (scores - scores.max(axis=1, keepdims=True)).clip(
            min=-MAX_WORD_EVIDENCE
        )
        return np.where(is_candidate, relative_scores, _EXCLUDED_SCORE)


def fit_language_model(docs: DataFrame, switch_penalty: float = 10.0) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicate rows.

    Counts are aggregated into a fixed-size table per language, for at most ``MAX_LANGUAGES``
    languages. ``switch_penalty`` is the cost of a language switch, in nats.
    """
    examples = docs.select(F.col("lang").cast("string").alias("lang"), "text").dropna(
        subset="lang"
    )
    lang_rows = examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    lang_names = [*sorted(row.lang for row in lang_rows), UNDETERMINED]
    feature_counts = (
        map_texts(examples, _count_features, "lang string, feature int, count double")
        .groupBy("lang", "feature")
        .agg(F.sum("count").cast("float"))
        .withColumn(
            "lang", array_index_of(F.lit(lang_names), F.col("lang")).cast("short")
        )
    )
    lang_idx, feature_idx, count = (
        column.to_numpy() for column in feature_counts.toArrow().columns
    )
    observed_langs, lang_idx = np.unique(lang_idx, return_inverse=True)
    languages = [lang_names[i] for i in observed_langs] or [UNDETERMINED]
    counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    counts[lang_idx, feature_idx] = count

    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True).clip(min=1)
        for part in np.hsplit(counts, [_NUM_GRAM_BUCKETS])
    )
    # Smooth with the mean over all languages, so an unseen n-gram scores the same in each.
    smoothed = 0.99 * ngram_freqs + 0.01 * ngram_freqs.mean(axis=0) + 1e-9
    scripts = script_freqs >= MIN_SCRIPT_SHARE
    scripts |= ~scripts.any(axis=0)
    return LanguageModel(languages, np.log(smoothed), scripts, switch_penalty)


def viterbi_decode(
    scores: np.ndarray, row_idx: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences and return the label of each element.

    ``scores[row_idx[i]]`` holds the label scores of element ``i``. Each switch costs ``penalty``.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[longest_first]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    path_scores = np.zeros((len(lengths), scores.shape[1]))
    switched = np.empty((len(row_idx), scores.shape[1]), bool)
    backpointers = np.empty(len(row_idx), np.int64)
    for step, num_active in enumerate(active_counts.tolist()):
        pos = starts[:num_active] + step
        prev_scores = path_scores[:num_active]
        switch_scores = prev_scores.max(axis=1, keepdims=True) - penalty
        switched[pos], backpointers[pos] = (
            prev_scores < switch_scores,
            prev_scores.argmax(axis=1),
        )
        path_scores[:num_active] = (
            np.maximum(prev_scores, switch_scores) + scores[row_idx[pos]]
        )

    path = np.empty(len(row_idx), np.int64)
    labels = path_scores.argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts.tolist()))):
        pos = starts[:num_active] + step
        active_labels = labels[:num_active]
        path[pos] = active_labels
        labels[:num_active] = np.where(
            switched[pos, active_labels], backpointers[pos], active_labels
        )
    return path


def _get_script(character: str) -> int:
    if letter_match := _LETTER_PATTERN.match(character):
        return letter_match.lastindex
    return COMBINING if _MARK_PATTERN.match(character) else GAP


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), _get_script)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, and the dictionary code of each element."""
    encoded = pc.dictionary_encode(values)
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[inverse] = np.arange(len(values))
    return unique_idx, inverse


def _hash_ngrams(words: Words, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pad the selected words with spaces and return each n-gram's hash and word index."""
    lengths = words.ends[indices] - words.starts[indices] + 2
    word_idx = parent_indices(lengths)
    pos = concat_ranges(0, lengths)
    padded = words.data[concat_ranges(words.starts[indices] - 1, lengths)].astype(
        np.uint64
    )
    padded[(pos == 0) | (pos == lengths[word_idx] - 1)] = ord(" ")
    packed = np.ones_like(padded)
    ngrams = []
    ngram_word_idx = []
    for order in range(GRAM_ORDERS):
        packed = np.roll(packed, 1) << 8 | padded
        ngrams.append(packed[pos >= order])
        ngram_word_idx.append(word_idx[pos >= order])
    return (mix64(np.concatenate(ngrams)) >> 64 - GRAM_BITS).view(
        np.int64
    ), np.concatenate(ngram_word_idx)


def _count_features(examples: pa.RecordBatch) -> tuple:
    """Count a batch's n-grams and scripts by language. Script ids follow the n-gram buckets."""
    langs, features, counts = [], [], []
    for lang in examples["lang"].unique():
        words = _tokenize(examples["text"].filter(pc.equal(examples["lang"], lang)))
        unique_idx, inverse = _factorize(words.hashes())
        ngrams, word_idx = _hash_ngrams(words, unique_idx)
        ngram_counts = np.bincount(
            ngrams, np.bincount(inverse)[word_idx], _NUM_GRAM_BUCKETS
        )
        feature_counts = np.concatenate([ngram_counts, np.bincount(words.kinds)])
        features.append(np.flatnonzero(feature_counts))
        counts.append(feature_counts[features[-1]])
        langs.append(pa.repeat(lang, len(features[-1])))
    return pa.concat_arrays(langs), np.concatenate(features), np.concatenate(counts)


def _build_spans(
    words: Words, text_idx: np.ndarray, path: np.ndarray, lang_names: pa.Array
) -> pa.ListArray:
    first_word = run_starts(text_idx, path)
    last_word = np.append(first_word, len(path))[1:] - 1
    columns = {
        "lang": lang_names.take(path[first_word]),
        "start": words.code_points(words.starts[first_word], text_idx[first_word]),
        "end": words.code_points(words.ends[last_word], text_idx[first_word]),
    }
    spans_per_text = np.bincount(text_idx[first_word], minlength=len(words.counts))
    return to_list_array(pa.record_batch(columns).to_struct_array(), spans_per_text)
