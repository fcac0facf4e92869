"""Binary codes for vectors, and hash tables for near-neighbour search in Hamming space.

The codes follow Gong and Lazebnik, "Iterative Quantization" (2011): principal components are
rotated towards the vertices of a hypercube, which balances the bits. The tables follow Norouzi et
al., "Fast Search in Hamming Space with Multi-Index Hashing" (2012): each is keyed by a different
substring of the code, so similar codes collide in at least one table.
"""

from dataclasses import dataclass

import numpy as np

ROTATION_BITS = 64
ROTATION_STEPS = 20
MAX_ROTATIONS = 192
SIGNATURE_BITS = 256
VECTORS_PER_KEY = 4
_NUM_PROBES = 4096
# Pseudo-count to shrink the mean towards zero: in a small sample it may lie between near-duplicates.
_CENTRE_PRIOR = 32


@dataclass
class CodeBook:
    """Parameters for encoding vectors as binary codes and hash table keys.

    The first ``SIGNATURE_BITS`` bits of a code form its signature. Signatures of similar vectors
    are within Hamming distance ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def encode(
        self, vectors: np.ndarray, tables: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's keys for the given tables, and its signature as 64-bit words."""
        centred = normalize_rows(vectors) - self.centre
        key_bits = self.key_bits
        bits = (
            centred
            @ self.projection[:, tables.start * key_bits : tables.stop * key_bits]
            > 0
        )
        keys = bits.reshape(len(bits), len(tables), key_bits) @ (
            1 << np.arange(key_bits)
        )
        signatures = np.packbits(
            centred @ self.projection[:, :SIGNATURE_BITS] > 0, axis=1
        )
        return keys + (np.array(tables) << key_bits), signatures.view(np.int64)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows losslessly by powers of two to prevent overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)


def fit_code_book(
    sample: np.ndarray, num_vectors: int, threshold: float, recall: float
) -> CodeBook:
    """Fit codes for ``num_vectors`` vectors on half of a sample, and size the tables on the rest.

    The key length targets a few vectors per bucket. Rotations, and therefore tables, are added
    until ``recall`` is reached both for synthetic pairs at exactly the cosine ``threshold`` and for
    the least similar real matches found by brute force. If that requires more than
    ``MAX_ROTATIONS``, or more tables than there are buckets per table, the keys are shortened
    instead, down to a single bucket in the worst case.
    """
    rng = np.random.default_rng(0)
    sample = normalize_rows(sample)
    train = sample[: (len(sample) + 1) // 2]
    held_out = sample[len(sample) // 2 :]
    centre = train.sum(axis=0) / (len(train) + _CENTRE_PRIOR)
    centred = train - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -ROTATION_BITS:]
    pairs = _synthesize_pairs(held_out, threshold, rng), _find_least_similar_pairs(
        held_out, threshold
    )
    left, right = (np.vstack(side) - centre for side in zip(*pairs))

    key_bits = (num_vectors // VECTORS_PER_KEY).bit_length()
    projections = []
    bit_matches = np.empty((len(left), 0), bool)
    while bit_matches.shape[1] < SIGNATURE_BITS or not (
        num_tables := _count_required_tables(bit_matches, key_bits, recall)
    ):
        max_bits = max(SIGNATURE_BITS, key_bits * 2**key_bits)
        if len(projections) < MAX_ROTATIONS and bit_matches.shape[1] < max_bits:
            projection = components @ learn_rotation(centred @ components, rng)
            projections.append(projection)
            bit_matches = np.hstack(
                [bit_matches, (left @ projection > 0) == (right @ projection > 0)]
            )
        else:
            key_bits -= 1
    radius = int((~bit_matches[:, :SIGNATURE_BITS]).sum(axis=1).max())
    return CodeBook(centre, np.hstack(projections), num_tables, key_bits, radius)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation from a random start by alternating sign and rotation updates."""
    target = rng.standard_normal((points.shape[1], ROTATION_BITS))
    # Keep a small multiple of the initial matrix to resolve directions with zero variance.
    regularizer = 1e-6 * target
    for _ in range(ROTATION_STEPS):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        target = points.T @ np.sign(points @ rotation) + regularizer
    return rotation


def _synthesize_pairs(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate pairs at the given cosine similarity, along directions in which the data vary."""
    anchors, sample_a, sample_b = (rng.choice(vectors, _NUM_PROBES) for _ in range(3))
    directions = sample_a - sample_b + 1e-3 * rng.standard_normal(anchors.shape)
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    return anchors, normalize_rows(
        cosine * anchors + np.sqrt(1 - cosine**2) * normalize_rows(directions)
    )


def _find_least_similar_pairs(
    vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each vector with its least similar neighbour that meets the cosine threshold, if any."""
    neighbour_blocks = []
    for block in np.array_split(vectors, 32):
        cosines = block @ vectors.T
        neighbour_blocks.append(
            np.where(cosines >= min(threshold, 1 - 1e-9), cosines, np.inf).argmin(
                axis=1
            )
        )
    neighbour_indices = np.concatenate(neighbour_blocks)
    has_neighbour = neighbour_indices != np.arange(len(vectors))
    return vectors[has_neighbour], vectors[neighbour_indices[has_neighbour]]


def _count_required_tables(
    bit_matches: np.ndarray, key_bits: int, recall: float
) -> int | None:
    """Return the minimum number of hash tables that achieves ``recall``, or None if unreachable."""
    max_tables = min(2**key_bits, bit_matches.shape[1] // max(1, key_bits))
    collisions = (
        bit_matches[:, : max_tables * key_bits]
        .reshape(len(bit_matches), max_tables, key_bits)
        .all(axis=2)
    )
    synthetic, real = np.split(
        np.logical_or.accumulate(collisions, axis=1), [_NUM_PROBES]
    )
    meets_recall = (synthetic.mean(axis=0) >= recall) & (
        real.sum(axis=0) >= recall * len(real)
    )
    return int(meets_recall.argmax()) + 1 if meets_recall.any() else None
