"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Each superstep range-sorts the unassigned chunks together with the gaps (free space) of the open
sequences, largest first. A scan in that order matches each chunk to the smallest gap that fits it
and that no higher-priority chunk has claimed. The gaps then shrink, and unmatched chunks are retried.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import get_shuffle_partitions, union_by_name
from storegauge.llm.rows import (
    temp_column_name,
    materialize_and_cleanup,
    prefix_sum,
    with_prefix_sum,
)
from storegauge.llm.tasks import Batches, batch_by_weight, map_batches
from storegauge.llm.tokenizing import Encoding, valid_utf8_text
from storegauge.storage.scratch import discard

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TOKENS_PER_BATCH = 500_000


def chunk_documents(
    documents: DataFrame, encoding: Encoding, capacity: int
) -> DataFrame:
    """Tokenize the documents into chunks, splitting only those longer than ``capacity`` tokens.

    Every chunk of a document except the first is full. Returns ``doc_id``, the zero-based chunk
    index ``piece``, ``start`` within the document, ``length``, and ``ids`` as little-endian unsigned
    32-bit integers. A null or empty text produces one chunk holding the end token. Duplicate rows
    and rows without an id are chunked like any other. Other columns are ignored, and empty input
    returns no chunks.
    """
    return map_batches(
        documents.select(F.col("doc_id").cast("long"), valid_utf8_text()),
        partial(_chunk_batches, encoding=encoding, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset``, using best fit to keep the sequence count low.

    Every row with a ``length`` from 1 to ``capacity`` gets its own position, including duplicates.
    Sequences are filled contiguously from offset 0, and their ids are arbitrary labels. Chunks of
    equal length are ranked by ``doc_id`` and ``piece``, so the input's partitioning and order do not
    affect what is packed together. Input order only breaks ties when those columns are equal or
    missing. Rows with a null or out-of-range length get null in both columns. See the package
    docstring for how empty tables and column name conflicts are handled.

    Only per-length counts are collected to the driver. To handle skew, a length with more than one
    task's share of the rows is split across several tasks.
    """
    row_id_col = temp_column_name("number")
    indexed_df = materialize_and_cleanup(
        chunks_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        ),
        "pieces",
    )
    is_partial = F.coalesce(F.col("length").between(1, capacity - 1), F.lit(False))
    partial_chunks_df = indexed_df.filter(is_partial)
    assignments_df, num_sequences = _pack_best_fit(
        _rank_chunks(partial_chunks_df, row_id_col), capacity
    )
    is_full = F.col("length") == capacity
    full_or_invalid_df = indexed_df.filter(~is_partial).withColumns(
        {
            "sequence_id": F.when(is_full, F.col(row_id_col) + num_sequences),
            "offset": F.when(is_full, F.lit(0).cast("long")),
        }
    )
    packed_df = partial_chunks_df.join(assignments_df, row_id_col)
    return packed_df.drop(row_id_col).union(full_or_invalid_df.drop(row_id_col))


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with the concatenated ``ids`` and the
    chunks' ``doc_ids`` and ``lengths``, from which an attention mask can be built."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


@dataclass
class _Census:
    """Histograms of unassigned chunks and open gaps by size, from 0 to the capacity."""

    pieces: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, entries_df: DataFrame, capacity: int) -> "_Census":
        counts = np.zeros((2, capacity + 1), np.int64)
        for is_gap, size, count in (
            entries_df.groupBy("is_gap", "size").count().collect()
        ):
            counts[int(is_gap), size] = count
        return cls(*counts)

    @property
    def lengths(self) -> list[int]:
        return np.flatnonzero(self.pieces).tolist()

    def sequences_to_open(self) -> int:
        """Return a lower bound on the new sequences the longest chunks need, by volume or by count.

        Chunks that fit a sequence once, twice or three times are handled in that order, so that
        each size class can still use the gaps left by the previous one.
        """
        sizes = np.arange(len(self.gaps))
        max_length = self.lengths[-1]
        capacity = sizes[-1]
        chunks_per_sequence = capacity // max_length
        length_cutoff = (
            capacity // (chunks_per_sequence + 1) if chunks_per_sequence <= 3 else 0
        )
        lower_bounds = [0]
        for min_length in (length for length in self.lengths if length > length_cutoff):
            excess_tokens = (self.pieces - self.gaps)[min_length:] @ sizes[min_length:]
            excess_chunks = self.pieces[min_length:].sum() - self.gaps @ (
                sizes // min_length
            )
            lower_bounds += [
                -(-excess_tokens // capacity),
                -(-excess_chunks // (capacity // min_length)),
            ]
        return int(max(lower_bounds))

    def seats(self) -> np.ndarray:
        """Return the number of slots per gap size: how many chunks a gap may accept in one step.

        This is the number of longest chunks that fit the gap, capped once there are enough slots
        for every chunk.
        """
        guaranteed_slots = np.arange(len(self.gaps)) // self.lengths[-1]
        max_slots = 1
        while (
            max_slots < guaranteed_slots[-1]
            and self.gaps @ guaranteed_slots.clip(max=max_slots) < self.pieces.sum()
        ):
            max_slots *= 2
        return guaranteed_slots.clip(1, max_slots)

    def lanes(self, num_tasks: int) -> Column:
        """Return the number of salt buckets per ``size``, so each holds at most one task's share."""
        row_counts = np.maximum(self.pieces, self.gaps * self.seats())
        row_counts[: self.lengths[0]] = 0
        bucket_counts = np.ceil(row_counts / row_counts.sum() * num_tasks).astype(int)
        map_entries = "".join(
            f", {size}, {bucket_counts[size]}"
            for size in np.flatnonzero(bucket_counts > 1)
        )
        return F.expr(f"coalesce(try_element_at(map(0, 1{map_entries}), size), 1)")


def _rank_chunks(chunks_df: DataFrame, row_id_col: str) -> DataFrame:
    """Return each chunk's row id and ``size``, with its rank as ``id``."""
    sort_cols = [name for name in ("doc_id", "piece") if name in chunks_df.columns]
    projected_df = chunks_df.selectExpr(
        *sort_cols, "int(length) AS size", row_id_col, "1 AS one"
    )
    ranked_df = with_prefix_sum(projected_df, [*sort_cols, "size", row_id_col], "one")
    return ranked_df.selectExpr(row_id_col, "size", "before AS id")


def _pack_best_fit(ranked_df: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return each ranked chunk's row id, ``sequence_id`` and ``offset``, and the sequence count."""
    entries_df = ranked_df.selectExpr("false AS is_gap", "id", "size")
    empty_df = entries_df.limit(0).selectExpr("id", "id AS sequence_id", "id AS offset")
    step_dfs, num_sequences = [], 0
    while (histogram := _Census.of(entries_df, capacity)).lengths:
        num_new_sequences = histogram.sequences_to_open()
        histogram.gaps[capacity] += num_new_sequences
        new_sequences_df = entries_df.sparkSession.range(
            num_sequences, num_sequences + num_new_sequences
        )
        num_sequences += num_new_sequences
        entries_df = entries_df.union(
            new_sequences_df.selectExpr("true", "id", str(capacity))
        )
        matched_df = _match_chunks_to_gaps(entries_df, histogram)
        step_dfs.append(
            materialize_and_cleanup(_fill_gaps(matched_df, capacity), "packing-step")
        )
        entries_df = (
            step_dfs[-1].filter("offset IS NULL").select("is_gap", "id", "size")
        )
    assigned_dfs = (
        step_df.filter("offset IS NOT NULL").select(*empty_df.columns)
        for step_df in step_dfs
    )
    assignments_df = materialize_and_cleanup(
        union_by_name([empty_df, *assigned_dfs])
        .join(ranked_df, "id")
        .drop("id", "size"),
        "places",
    )
    discard(*step_dfs)
    return assignments_df, num_sequences


def _match_chunks_to_gaps(entries_df: DataFrame, histogram: _Census) -> DataFrame:
    """Add ``sequence_id`` and its free space (``room``) to gaps and to chunks matched to a slot.

    Conceptually, a scan from largest to smallest pushes free slots onto a stack and each chunk pops
    the top one. The stack height is a prefix sum, which each range offsets by the totals of the
    preceding ranges. No actual stack is needed: a chunk's slot is the previous row at its height.
    """
    num_slots_expr = (
        f"least(greatest(size div {histogram.lengths[-1]}, 1), {histogram.seats()[-1]})"
    )
    num_salt_buckets = histogram.lanes(get_shuffle_partitions(entries_df.sparkSession))
    salted_df = (
        entries_df.filter(F.col("size") >= histogram.lengths[0])
        .withColumn(
            "seat", F.expr(f"explode(sequence(1, if(is_gap, {num_slots_expr}, 1)))")
        )
        .withColumn("lane", F.pmod(F.xxhash64("id", "seat"), num_salt_buckets))
        .withColumn("step", F.expr("if(is_gap, 1, -1)"))
    )
    group_cols = ["size", "is_gap", "lane"]
    sort_order = [F.desc("size"), F.desc("is_gap"), F.asc("lane")]
    group_offsets_df = (
        salted_df.groupBy(*group_cols)
        .agg(F.sum("step").alias("total"))
        .select(*group_cols, prefix_sum("total", sort_order).alias("carry"))
    )
    heights_df = (
        salted_df.repartitionByRange(*sort_order)
        .withColumn("rise", prefix_sum("step", ["id", "seat"], within=group_cols))
        .join(F.broadcast(group_offsets_df), group_cols)
        .withColumn("height", F.expr("carry + rise + int(is_gap)"))
    )
    height_window = Window.partitionBy("height").orderBy(*sort_order)
    gap_columns = {
        name: F.when(F.col("is_gap"), F.col(source)).otherwise(
            F.lag(source).over(height_window)
        )
        for name, source in {"sequence_id": "id", "room": "size"}.items()
    }
    matched_df = heights_df.withColumns(gap_columns).filter("seat = 1")
    return matched_df.select("is_gap", "id", "size", *gap_columns)


def _fill_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each matched chunk its ``offset``, and reduce the ``size`` of its gap accordingly."""
    keyed_df = matched_df.withColumns(
        {
            "tokens": F.expr("if(is_gap, 0, size)"),
            "meeting": F.expr("coalesce(sequence_id, -1 - id)"),
        }
    )
    tokens_used = prefix_sum(
        "tokens", ["is_gap", F.desc("size"), "id"], within=["meeting"]
    )
    return keyed_df.withColumn("taken", tokens_used).selectExpr(
        "is_gap",
        "id",
        "int(if(is_gap, size - taken, size)) AS size",
        "sequence_id",
        f"if(is_gap, NULL, {capacity} - room + taken) AS offset",
    )


def _chunk_batches(batches: Batches, encoding: Encoding, capacity: int) -> Batches:
    chunks = _iter_chunks(batches, encoding, capacity)
    for chunk_batch in batch_by_weight(
        chunks, _TOKENS_PER_BATCH, lambda chunk: chunk["length"] + 50
    ):
        yield pa.RecordBatch.from_pylist(chunk_batch, _CHUNK_SCHEMA)


def _iter_chunks(batches: Batches, encoding: Encoding, capacity: int) -> Iterator[dict]:
    encoder = encoding.encoder()
    for batch in batches:
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            for chunk_idx, end in enumerate(
                reversed(range(len(token_ids), 0, -capacity))
            ):
                start = max(0, end - capacity)
                yield {
                    "doc_id": doc_id,
                    "piece": chunk_idx,
                    "start": start,
                    "length": end - start,
                    "ids": token_ids[start:end].tobytes(),
                }
