"""Vectorized word tokenization and hashing, without allocating a string per word."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from adcadence.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
)

# Character classes. A word is a run of one class; classifiers may also use the values in between.
GAP, PLAIN, COMBINING, ALONE = 0, 1, 254, 255

_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def between_spaces(character: str) -> int:
    """Classify a character so that words are split on ASCII whitespace."""
    return GAP if character in " \t\n\v\f\r" else PLAIN


def between_spaces_or_alone(character: str) -> int:
    """Like ``between_spaces``, but in scripts without spaces each character is a word."""
    return (
        ALONE
        if _UNSPACED_SCRIPT_PATTERN.match(character)
        else between_spaces(character)
    )


def letters_and_digits(character: str) -> int:
    """Like ``between_spaces_or_alone``, but punctuation and symbols separate words too."""
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return between_spaces_or_alone(character) if is_word_char else GAP


@dataclass
class Words:
    """The words in a batch of texts, stored as byte ranges of the concatenated UTF-8 ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return parent_indices(self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or its first ``max_bytes`` bytes, to 64 bits using 8-byte chunks."""
        lengths = (self.ends - self.starts).clip(0, max_bytes)
        chunk_counts = (lengths + 7) // 8
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        chunk_sizes = np.minimum(np.repeat(lengths, chunk_counts) - chunk_offsets, 8)
        u64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        values = u64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets] << (
            64 - 8 * chunk_sizes
        ).view(np.uint64)
        values ^= (chunk_offsets + chunk_sizes).view(np.uint64) * GOLDEN_GAMMA
        return np.add.reduceat(mix64(values), lengths_to_offsets(chunk_counts)[:-1])

    def code_points(self, offsets: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        starts = self.text_starts[text_indices]
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        return (
            offsets
            - starts
            - (continuations.searchsorted(offsets) - continuations.searchsorted(starts))
        )


def split_words(texts: pa.Array, classify_char: Callable[[str], int]) -> Words:
    """Split valid UTF-8 texts into words by character class; null texts produce no words."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    text_offsets = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1)
    data = np.frombuffer(lines.buffers()[2], np.uint8, text_offsets[-1])
    classes = _classify_bytes(data, classify_char)
    is_boundary = (np.diff(classes, prepend=np.uint8(GAP)) != 0) | (
        (classes == ALONE) & (data >= 0xC0)
    )
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(classes[boundaries])
    starts = boundaries[start_indices]
    ends = boundaries[start_indices + 1]
    counts = np.diff(starts.searchsorted(text_offsets))
    return Words(data, text_offsets[:-1], starts, ends, classes[starts], counts)


def _classify_bytes(
    data: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    ascii_classes = bytes(classify_char(chr(code)) for code in range(128)) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    non_ascii_classes = np.array(
        [classify_char(chr(code)) for code in unique_codes], np.uint8
    )[inverse]
    classes[non_ascii] = non_ascii_classes[np.cumsum(data[non_ascii] >= 0xC0) - 1]
    mark_offsets = np.flatnonzero(classes == COMBINING)
    base_offsets = np.where(np.diff(mark_offsets, prepend=-2) > 1, mark_offsets - 1, -1)
    classes[mark_offsets] = classes[np.maximum.accumulate(base_offsets)]
    return classes


def sequence_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at the given offsets from each position, zero-padding past the end."""
    padded = np.pad(hashes, (0, max(offsets)))
    combined = np.full(
        len(hashes), sum(1 << offset for offset in offsets) % 2**64, np.uint64
    )
    for offset in offsets:
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes and their count.

    A text shorter than ``width`` words forms a single shingle; a text with no words has none.
    """
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = sequence_hashes(padded, range(width))[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    for text_shingles in np.split(shingles, counts.cumsum()):
        text_shingles.sort()
    text_indices = parent_indices(counts)
    distinct = run_starts(text_indices, shingles)
    return shingles[distinct], np.bincount(
        text_indices[distinct], minlength=len(counts)
    )
