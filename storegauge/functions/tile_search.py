"""Per-task step of the cosine join: look up a tile's probes in an inverted index of its targets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECIMALS = 9

# Pruning bounds are relaxed by this much so they never discard a pair that matches after rounding.
_ROUNDING_TOLERANCE = 2 * 10**-DECIMALS
_PAIRS_PER_BATCH = 50_000


def search_tile(
    batches: Iterator[pa.RecordBatch], threshold: float, count: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield the matching pairs in one tile. Probes are the rows with non-null ``masses``."""
    if not (batches := list(batches)):
        return
    tile = pa.Table.from_batches(batches)
    probes = tile.filter(pc.is_valid(tile["masses"]))
    targets = tile.filter(pc.is_null(tile["masses"]))
    del batches, tile
    if not probes.num_rows or not targets.num_rows:
        return
    targets = targets.sort_by([("owner", "ascending"), ("target", "ascending")])
    index = _InvertedIndex(targets, threshold, count)
    codes = index.codes(probes)
    squared_weights = pc.list_flatten(probes["masses"]).to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(probes["masses"]).to_numpy())
    buffer, num_buffered = [], 0
    for probe_row, (start, end) in enumerate(pairwise([0, *end_offsets])):
        target_rows, cosines = index.search(
            codes[start:end], squared_weights[start:end]
        )
        buffer.append((np.full(len(target_rows), probe_row), target_rows, cosines))
        num_buffered += len(target_rows)
        if num_buffered >= _PAIRS_PER_BATCH or probe_row == len(end_offsets) - 1:
            probe_rows, target_rows, cosines = map(np.concatenate, zip(*buffer))
            target_columns = {
                name: targets[name].take(target_rows) for name in ("target", "owner")
            }
            pairs = {
                "probe": probes["probe"].take(probe_rows),
                **target_columns,
                "cosine": cosines,
            }
            yield from pa.table(pairs).to_batches()
            buffer, num_buffered = [], 0


class _InvertedIndex:
    """Maps each feature to its posting list: the sorted indices of the target rows that have it."""

    def __init__(self, targets: pa.Table, threshold: float, count: int | None):
        self.threshold, self.count = threshold, count
        self.features = pc.unique(pc.list_flatten(targets["features"]))
        self.owners = pc.index_in(
            targets["owner"], pc.unique(targets["owner"])
        ).to_numpy()
        self.norms = targets["norm"].to_numpy()
        self.sums = np.zeros(targets.num_rows)
        codes = self.codes(targets)
        sizes = pc.list_value_length(targets["features"]).to_numpy()
        rows = np.repeat(np.arange(targets.num_rows), sizes)[
            np.argsort(codes, kind="stable")
        ]
        self.holders = np.split(rows, np.cumsum(np.bincount(codes)))

    def codes(self, sets: pa.Table) -> np.ndarray:
        """Return each feature's index in ``holders``. Unknown ones map to the last, empty list."""
        indices = pc.index_in(pc.list_flatten(sets["features"]), self.features)
        return indices.fill_null(-1).to_numpy()

    def search(
        self, codes: np.ndarray, squared_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching rows and cosines for one probe, its features in ascending weight."""
        cumulative_weights = np.cumsum(squared_weights)
        probe_norm = np.sqrt(cumulative_weights[-1])
        cutoff = cumulative_weights[:-1].searchsorted(
            (probe_norm * max(self.threshold - _ROUNDING_TOLERANCE, 0)) ** 2
        )
        candidate_lists = []
        for code, squared_weight in zip(codes[cutoff:], squared_weights[cutoff:]):
            postings = self.holders[code]
            previous_sums = self.sums[postings]
            self.sums[postings] = previous_sums + squared_weight
            candidate_lists.append(postings[previous_sums == 0])
        candidates = np.concatenate(candidate_lists)
        dot_products = self.sums[candidates]
        norms = self.norms[candidates] * probe_norm
        self.sums[candidates] = 0

        _, lower_bounds = self._matches(candidates, dot_products / norms)
        min_cosine = (
            lower_bounds[-1] if 0 < len(lower_bounds) == self.count else self.threshold
        )
        viable = np.flatnonzero(
            dot_products + squared_weights[:cutoff].sum()
            >= norms * (min_cosine - _ROUNDING_TOLERANCE)
        )
        candidates = candidates[viable]
        dot_products = dot_products[viable]
        norms = norms[viable]
        for code, squared_weight in zip(codes[:cutoff], squared_weights[:cutoff]):
            if len(postings := self.holders[code]):
                dot_products += squared_weight * (
                    postings.take(postings.searchsorted(candidates), mode="clip")
                    == candidates
                )
        return self._matches(candidates, dot_products / norms)

    def _matches(
        self, found: np.ndarray, cosines: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter by the threshold; if ``count`` is set, keep the best row of each top owner."""
        cosines = cosines.round(DECIMALS)
        selected = np.flatnonzero(cosines >= self.threshold)
        if self.count is not None:
            selected = selected[np.lexsort((found[selected], -cosines[selected]))]
            _, first_per_owner = np.unique(
                self.owners[found[selected]], return_index=True
            )
            selected = selected[np.sort(first_per_owner)[: self.count]]
        return found[selected], cosines[selected]
