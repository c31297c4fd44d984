"""Executor-side code for ``substring_dedup``: split text into segments and compare their windows."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from storegauge.llm.rows import ROW_KEY
from storegauge.llm.suffix_array import concat_ranges, build_suffix_arrays
from storegauge.llm.tasks import Batches, batch_by_weight

_BYTE_HASHES = np.array(
    [xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
# Hash batches are sized to fit in the CPU cache. Sorting benefits from batching many texts.
_HASH_BATCH_BYTES = 50_000
_SORT_BATCH_BYTES = 1_000_000
_ROWS_PER_BATCH = 20_000


def cut_segments(
    batches: Batches, window: int, anchor_bytes: int, with_data: bool
) -> Batches:
    """Split the windows that start in ``spans`` into runs that share an anchor (minimizer).

    Takes keyed rows whose ``data`` begins at byte offset ``base`` of the document. Yields keyed
    rows with the ``start`` and ``end`` of the run's window start positions, its ``anchor``, a
    ``recurs`` flag and, if ``with_data`` is set, its ``data``. The flag marks an anchor that
    repeats within the run, which is always the case if two of the run's windows are equal.
    """
    for batch in batches:
        chunks = _iter_span_chunks(batch, window)
        chunk_batches = batch_by_weight(
            chunks, _HASH_BATCH_BYTES, lambda chunk: len(chunk[2])
        )
        segment_batches = (
            _split_into_segments(
                batch.select(ROW_KEY), chunk_batch, window, anchor_bytes, with_data
            )
            for chunk_batch in chunk_batches
        )
        yield from map(
            pa.concat_batches, batch_by_weight(segment_batches, _ROWS_PER_BATCH)
        )


def first_windows(batches: Batches, window: int) -> Batches:
    """Yield runs of first-occurrence windows as keyed rows with ``start`` and ``end``.

    Each input row holds all distinct ``segments`` of an anchor, earliest first, and their
    ``n_bytes``. Equal windows are adjacent in the suffix array of the concatenated segments.
    """
    for batch in batches:
        sort_batch_ids = np.cumsum(batch["n_bytes"].to_numpy()) // _SORT_BATCH_BYTES
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(sort_batch_ids)) + 1, len(batch)]
        ):
            yield _find_first_windows(batch["segments"][start:end], window)


def _find_minimizers(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum substring hash, and the windows starting with that substring."""
    hashes = _BYTE_HASHES.take(data)
    for multiplier, shift in zip(_BYTE_HASHES | 1, _doubling_shifts(anchor_bytes)):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    min_hashes = hashes = hashes.view(np.int64)
    for shift in _doubling_shifts(window - anchor_bytes + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
    return min_hashes, np.flatnonzero(min_hashes == hashes[: len(min_hashes)])


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that combine per-position values into sliding aggregates over ``width``."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift


def _iter_span_chunks(
    batch: pa.RecordBatch, window: int
) -> Iterator[tuple[int, int, memoryview]]:
    """Yield the row index, start offset and bytes of each span's windows, chunking long spans."""
    rows = zip(batch["data"], batch["base"].to_pylist(), batch["spans"].to_pylist())
    for row_index, (data, base, spans) in enumerate(rows):
        view = memoryview(data.as_buffer())
        for span in spans:
            for start in range(span["start"], span["end"], _HASH_BATCH_BYTES):
                end = min(start + _HASH_BATCH_BYTES, span["end"])
                yield row_index, start, view[start - base : end - base + window - 1]


def _split_into_segments(
    keys: pa.RecordBatch,
    chunks: list[tuple],
    window: int,
    anchor_bytes: int,
    with_data: bool,
) -> pa.RecordBatch:
    row_indices, doc_offsets, buffers = zip(*chunks)
    data = b"".join(buffers)
    anchors, anchor_positions = _find_minimizers(
        np.frombuffer(data, np.uint8), window, anchor_bytes
    )
    offsets = np.cumsum([0, *map(len, buffers)])
    start_limits = offsets[1:] - window + 1

    is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_boundary[offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    chunk_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[chunk_ids]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    chunk_ids = chunk_ids[in_bounds]

    # In periodic text an anchor repeats indefinitely, so split runs at the normal maximum length.
    max_run_length = window - anchor_bytes + 1
    split_counts = -((starts - ends) // max_run_length)
    starts = (
        np.repeat(starts, split_counts)
        + concat_ranges(np.zeros_like(split_counts), split_counts) * max_run_length
    )
    ends = np.minimum(np.repeat(ends, split_counts), starts + max_run_length)
    chunk_ids = np.repeat(chunk_ids, split_counts)

    shift = (np.array(doc_offsets) - offsets[:-1])[chunk_ids]
    segments = _build_run_batch(
        keys.take(np.array(row_indices)[chunk_ids]), starts + shift, ends + shift
    )
    anchor_repeats = anchor_positions.searchsorted(
        starts
    ) < anchor_positions.searchsorted(ends - 1)
    segments = segments.append_column("anchor", pa.array(anchors[starts]))
    segments = segments.append_column("recurs", pa.array(anchor_repeats))
    if not with_data:
        return segments
    slices = map(slice, starts.tolist(), (ends + window - 1).tolist())
    return segments.append_column(
        "data", pa.array(map(data.__getitem__, slices), pa.binary())
    )


def _find_first_windows(groups: pa.ListArray, window: int) -> pa.RecordBatch:
    segments = pa.RecordBatch.from_struct_array(groups.flatten())
    buffers = segments["data"].to_pylist()
    data = b"".join(buffers)
    offsets = np.cumsum([0, *map(len, buffers)])
    group_offsets = offsets[groups.offsets.to_numpy() - groups.offsets[0].as_py()]
    suffixes = build_suffix_arrays(
        np.frombuffer(data, np.uint8), np.diff(group_offsets)
    )

    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    suffixes = suffixes[is_window_start[suffixes]]
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=1)[
        suffixes
    ]
    distinct_indices = np.flatnonzero(
        np.concatenate([[True], windows[1:] != windows[:-1]])
    )

    is_first_occurrence = np.zeros(len(data) + 1, bool)
    is_first_occurrence[np.minimum.reduceat(suffixes, distinct_indices) + 1] = True
    starts, ends = np.flatnonzero(np.diff(is_first_occurrence)).reshape(-1, 2).T
    segment_ids = np.searchsorted(offsets, starts, "right") - 1
    shift = (segments["start"].to_numpy() - offsets[:-1])[segment_ids]
    return _build_run_batch(
        segments.select(ROW_KEY).take(segment_ids), starts + shift, ends + shift
    )


def _build_run_batch(
    keys: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    with_start = keys.append_column("start", pa.array(starts, pa.int32()))
    return with_start.append_column("end", pa.array(ends, pa.int32()))
