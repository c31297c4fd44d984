"""A k-d tree over the letter-count vectors of words, for finding words at edit distance 1.

Vectors are unary-encoded: bit ``32 * k + d`` is set when the count in dimension ``d`` exceeds ``k``.
A bounding box's corners are then the AND and the OR of its vectors, and L1 distance is a popcount.
Letters are hashed into 32 dimensions, whose counts saturate at four. Both steps can only reduce
distances, so there are no false negatives. Candidates are verified against the actual letters.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_DIMENSIONS, _LEVELS = 32, 4
_VALUES_PER_BATCH = 2_000_000

IndexPairs = tuple[np.ndarray, np.ndarray]


def letter_count_vectors(words: pa.Array) -> np.ndarray:
    """Encode each word's letter counts as a row of two 64-bit integers."""
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    bin_idx = word_idx * _DIMENSIONS + _code_points(words) % _DIMENSIONS
    counts = np.bincount(bin_idx, minlength=len(words) * _DIMENSIONS).reshape(
        -1, 1, _DIMENSIONS
    )
    unary = (counts > np.arange(_LEVELS)[:, None]).reshape(-1, _LEVELS * _DIMENSIONS)
    return np.packbits(unary, axis=1, bitorder="little").view("<u8")


class _TreeLevel(NamedTuple):
    """The nodes at one depth: bounding box, point index (-1 unless a leaf) and first child index."""

    lower: np.ndarray
    upper: np.ndarray
    point: np.ndarray
    child: np.ndarray


class KDTree:
    """A k-d tree of distinct count vectors, built and searched breadth-first, one level at a time.

    Each node is split at the dimension and count that divide its points most evenly.
    """

    def __init__(self, points: np.ndarray):
        bits = np.unpackbits(points.view(np.uint8), axis=1)
        bits = np.ascontiguousarray(bits[:, bits.min(axis=0) < bits.max(axis=0)])
        point_idx = np.arange(len(points))
        sizes = np.array([len(points)])
        self._levels = []
        while True:
            starts = sizes.cumsum() - sizes
            is_internal = sizes > 1
            level = _TreeLevel(
                lower=np.bitwise_and.reduceat(points[point_idx], starts),
                upper=np.bitwise_or.reduceat(points[point_idx], starts),
                point=np.where(is_internal, -1, point_idx[starts]),
                child=2 * (is_internal.cumsum() - 1),
            )
            self._levels.append(level)
            point_idx = point_idx[is_internal.repeat(sizes)]
            sizes = sizes[is_internal]
            if not len(point_idx):
                break
            bit_counts = np.add.reduceat(
                bits[point_idx], sizes.cumsum() - sizes, dtype=np.int32
            )
            split_bits = np.abs(2 * bit_counts - sizes[:, None]).argmin(axis=1)
            node_idx = np.arange(len(sizes)).repeat(sizes)
            child_idx = 2 * node_idx + bits[point_idx, split_bits[node_idx]]
            point_idx = point_idx[child_idx.argsort(kind="stable")]
            sizes = np.bincount(child_idx)

    def within(self, queries: np.ndarray, lost: int, gained: int) -> IndexPairs:
        """Return (query, point) index pairs where the point can be reached from the query by
        removing at most ``lost`` letters and adding at most ``gained``."""
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.intp)
        matches = []
        for level in self._levels:
            vectors = queries.take(query_idx, axis=0)
            min_lost = _norms(vectors & ~level.upper.take(node_idx, axis=0))
            min_gained = _norms(level.lower.take(node_idx, axis=0) & ~vectors)
            in_range = np.flatnonzero((min_lost <= lost) & (min_gained <= gained))
            query_idx = query_idx[in_range]
            node_idx = node_idx[in_range]
            is_leaf = level.point[node_idx] >= 0
            matches.append([query_idx[is_leaf], level.point[node_idx[is_leaf]]])
            child_idx = level.child[node_idx[~is_leaf]]
            query_idx = np.tile(query_idx[~is_leaf], 2)
            node_idx = np.concatenate([child_idx, child_idx + 1])
        return tuple(np.concatenate(matches, axis=1))


class WordTree:
    """An index of equal-length words. Anagrams map to the same point in the k-d tree."""

    def __init__(self, words: pa.Array):
        self._letters = _code_points(words).reshape(len(words), -1)
        self._length = self._letters.shape[1]
        points, word_to_point = np.unique(
            letter_count_vectors(words), axis=0, return_inverse=True
        )
        self._tree = KDTree(points)
        keys = (self._halves(self._letters) + word_to_point).ravel()
        order = keys.argsort()
        self._keys = keys[order]
        self._owners = order % len(words)

    def one_edit_from(self, probes: pa.Array) -> IndexPairs:
        """Return (probe, word) index pairs at edit distance 1. The probes must either all have the
        same length as the indexed words, or all be one letter longer."""
        letters = _code_points(probes).reshape(len(probes), -1)
        encoded_pairs = [np.zeros(0, np.intp)]
        for probe_idx, word_idx in self._candidates(probes, letters):
            is_match = _one_edit_apart(letters[probe_idx], self._letters[word_idx])
            encoded_pairs.append(
                probe_idx[is_match] * len(self._letters) + word_idx[is_match]
            )
        return np.divmod(np.unique(np.concatenate(encoded_pairs)), len(self._letters))

    def _candidates(
        self, probes: pa.Array, letters: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Yield batches of candidate (probe, word) index pairs from a range search of the tree.

        A point may hold a large number of anagrams. Since a single edit leaves one half of a word
        unchanged, only those that share a half with the probe are candidates.
        """
        queries, probe_to_query = np.unique(
            letter_count_vectors(probes), axis=0, return_inverse=True
        )
        is_substitution = letters.shape[1] == self._length
        query_idx, point_idx = self._tree.within(
            queries, lost=1, gained=int(is_substitution)
        )
        order = query_idx.argsort()
        query_idx = query_idx[order]
        point_idx = point_idx[order]
        half_hashes = self._halves(letters)
        batch_size = max(1, _VALUES_PER_BATCH // self._length)
        for probe_idx, hit_idx in _find_equal_pairs(
            probe_to_query, query_idx, batch_size
        ):
            for hashes in half_hashes:
                for row_idx, key_idx in _find_equal_pairs(
                    hashes[probe_idx] + point_idx[hit_idx], self._keys, batch_size
                ):
                    yield probe_idx[row_idx], self._owners[key_idx]

    def _halves(self, letters: np.ndarray) -> np.ndarray:
        """Hash each row's prefix and suffix, sized to match the two halves of an indexed word."""
        weights = np.random.default_rng(0).integers(-(2**63), 2**63, self._length)
        prefix_weights, suffix_weights = np.split(weights, [self._length // 2])
        return np.stack(
            [
                letters[:, : len(prefix_weights)] @ prefix_weights,
                letters[:, -len(suffix_weights) :] @ suffix_weights,
            ]
        )


def _code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")


def _norms(vectors: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(vectors)
    return popcounts[:, 0] + popcounts[:, 1]


def _find_equal_pairs(
    values: np.ndarray, sorted_values: np.ndarray, batch_size: int
) -> Iterator[IndexPairs]:
    """Equi-join ``values`` with ``sorted_values``, yielding the matching index pairs in batches."""
    match_starts = sorted_values.searchsorted(values)
    matched_rows = (
        np.flatnonzero(sorted_values.take(match_starts, mode="clip") == values)
        if len(sorted_values)
        else []
    )
    match_counts = (
        sorted_values.searchsorted(values[matched_rows], "right")
        - match_starts[matched_rows]
    )
    offsets = match_counts.cumsum() - match_counts
    total = match_counts.sum()
    for start in range(0, total, batch_size):
        pair_idx = np.arange(start, min(start + batch_size, total))
        run_idx = offsets.searchsorted(pair_idx, "right") - 1
        yield matched_rows[run_idx], match_starts[
            matched_rows[run_idx]
        ] + pair_idx - offsets[run_idx]


def _one_edit_apart(probes: np.ndarray, words: np.ndarray) -> np.ndarray:
    if probes.shape == words.shape:
        return (probes != words).sum(axis=1) == 1
    past_insertion = np.logical_or.accumulate(probes[:, :-1] != words, axis=1)
    return ~(past_insertion & (probes[:, 1:] != words)).any(axis=1)
