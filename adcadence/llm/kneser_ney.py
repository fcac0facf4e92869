"""A pair of interpolated Kneser-Ney bigram models, one for each of two classes of text.

Independently trained models would differ by chance on nearly every rare word, and that noise would
outweigh the few discriminative words. Both models therefore share pooled counts and one backoff
chain: from a bigram to its word's continuation count, and from an unknown word to its stem. Each
count is then reweighted by a class log odds ratio. An n-gram inherits the ratio of its backoff,
adjusted only as far as its own per-class counts support.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adcadence.llm.arrays import (
    lengths_to_offsets,
    mix64,
    find_sorted_indices,
    run_starts,
)
from adcadence.llm.words import Words, letters_and_digits, split_words

STEM_BYTES = 6
DISCOUNT = 0.75
# A log odds ratio must be significant at this z-score and exceed the odds explained by topic alone.
CONFIDENCE = 2.5
TOPIC_ODDS = 2.0

_START_TOKEN_ID = 0
_STEM_SHIFT = 32


def extract_bigrams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words, the ids of their preceding words, and their own ids.

    The upper 32 bits of an id are a hash of the word's stem, so ids sort by stem.
    """
    words = split_words(pc.utf8_lower(texts), letters_and_digits)
    ids = (
        words.hashes(STEM_BYTES) << _STEM_SHIFT | words.hashes() >> _STEM_SHIFT
    ).view(np.int64)
    prev_ids = np.roll(ids, 1)
    prev_ids[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = _START_TOKEN_ID
    return words, prev_ids, ids


@dataclass
class ClassModels:
    """Probability tables keyed by sorted ids, with one column each for class 0 and class 1.

    The last row of each table is the default for unknown ids.
    """

    stems: np.ndarray
    stem_chance: np.ndarray
    words: np.ndarray
    word_chance: np.ndarray
    backoff_weight: np.ndarray
    bigrams: np.ndarray
    bigram_chance: np.ndarray

    def chances(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each word's probability given the preceding word, under both models."""
        word_idx = find_sorted_indices(self.words, ids)
        unigram_probs = self.word_chance[word_idx]
        unigram_probs[word_idx < 0] = self.stem_chance[
            find_sorted_indices(self.stems, ids[word_idx < 0] >> _STEM_SHIFT)
        ]
        bigram_probs = self.bigram_chance[
            find_sorted_indices(self.bigrams, _bigram_ids(prev_ids, ids))
        ]
        return (
            bigram_probs
            + self.backoff_weight[find_sorted_indices(self.words, prev_ids)]
            * unigram_probs
        )

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's per-word log-likelihood ratio (class 1 vs. 0), or NaN if no words."""
        words, prev_ids, ids = extract_bigrams(texts)
        log_probs = np.log(self.chances(prev_ids, ids))
        totals = np.bincount(
            words.owners(), log_probs[:, 1] - log_probs[:, 0], len(texts)
        )
        return np.where(words.counts > 0, totals / words.counts.clip(min=1), np.nan)


def build_models(words: pa.Table, bigrams: pa.Table) -> ClassModels:
    """Estimate both models from counts, which may be pruned.

    Both tables have per-class counts in ``negative`` and ``positive``. ``bigrams`` is keyed by
    ``previous`` and ``word``. ``words`` is keyed by ``word``, and also has ``predecessors`` (number
    of distinct preceding words) and ``followed`` (number of occurrences as a bigram context).
    """
    words = words.sort_by("word")
    ids = words["word"].to_numpy()
    word_counts = _class_counts(words)
    prior = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + 2)

    stem_starts = run_starts(ids >> _STEM_SHIFT)
    stem_log_odds = _estimate_log_odds_ratio(
        np.add.reduceat(word_counts, stem_starts), prior, 0.0
    )
    stem_sizes = np.diff(stem_starts, append=len(ids))
    word_log_odds = _estimate_log_odds_ratio(
        word_counts, prior, np.repeat(stem_log_odds, stem_sizes)
    )

    # Mass discounted from known words is reserved for unknown words with the same stem.
    continuations = words["predecessors"].to_numpy().clip(min=1) - DISCOUNT
    word_mass = _append_default_row(
        _reweight_counts(continuations, word_log_odds, prior), 0
    )
    stem_mass = _append_default_row(
        _reweight_counts(DISCOUNT * stem_sizes, stem_log_odds, prior), 1
    )
    unigram_total = word_mass.sum(axis=0) + stem_mass.sum(axis=0)

    prev_idx, word_idx = (
        find_sorted_indices(ids, bigrams[name].to_numpy())
        for name in ("previous", "word")
    )
    in_vocab = (prev_idx >= 0) & (word_idx >= 0)
    prev_idx, word_idx, counts = (
        prev_idx[in_vocab],
        word_idx[in_vocab],
        _class_counts(bigrams)[in_vocab],
    )
    log_odds = (
        _estimate_log_odds_ratio(
            counts, prior, word_log_odds[prev_idx] + word_log_odds[word_idx]
        )
        - word_log_odds[prev_idx]
    )
    discounted = counts.sum(axis=1) - DISCOUNT
    bigram_mass = _reweight_counts(discounted, log_odds, prior)
    backoff_mass = words["followed"].to_numpy().clip(min=1) - np.bincount(
        prev_idx, discounted, len(ids)
    )
    context_total = np.stack(
        [
            backoff_mass + np.bincount(prev_idx, mass, len(ids))
            for mass in bigram_mass.T
        ],
        axis=1,
    )

    keys = _bigram_ids(ids[prev_idx], ids[word_idx])
    order = keys.argsort()
    return ClassModels(
        stems=ids[stem_starts] >> _STEM_SHIFT,
        stem_chance=np.float32(stem_mass / unigram_total),
        words=ids,
        word_chance=np.float32(word_mass / unigram_total),
        backoff_weight=np.float32(
            _append_default_row(backoff_mass[:, None] / context_total, 1)
        ),
        bigrams=keys[order],
        bigram_chance=np.float32(
            _append_default_row((bigram_mass / context_total[prev_idx])[order], 0)
        ),
    )


def _estimate_log_odds_ratio(
    counts: np.ndarray, prior: np.ndarray, baseline: np.ndarray | float
) -> np.ndarray:
    """Clip the ``baseline`` log odds ratio to the counts' Wilson interval plus a topic margin."""
    spread = np.sqrt(
        counts.prod(axis=1) / counts.sum(axis=1).clip(min=1) + CONFIDENCE**2 / 4
    )
    center = counts + CONFIDENCE**2 / 2
    half_width = CONFIDENCE * spread[:, None]
    lower, upper = (
        np.log(bound.clip(min=1e-9) / prior)
        for bound in (center - half_width, center + half_width)
    )
    margin = np.log(TOPIC_ODDS)
    return np.clip(
        baseline, lower[:, 1] - upper[:, 0] - margin, upper[:, 1] - lower[:, 0] + margin
    )


def _reweight_counts(
    counts: np.ndarray, log_odds: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Convert pooled counts to per-class counts, each scaled to the size of the full corpus."""
    odds = np.stack([np.ones(len(log_odds)), np.exp(log_odds)], axis=1)
    return counts[:, None] * odds / (odds @ prior)[:, None]


def _class_counts(table: pa.Table) -> np.ndarray:
    return np.stack(
        [table[name].to_numpy() for name in ("negative", "positive")], 1, dtype=float
    )


def _append_default_row(table: np.ndarray, value: float) -> np.ndarray:
    return np.vstack([table, [value, value]])


def _bigram_ids(prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return mix64(prev_ids).view(np.int64) ^ ids
