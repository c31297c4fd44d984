"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is a fixed-length byte string. A single suffix array over all windows would not fit in
one task, so they are partitioned by their *minimizer* (the ``anchor`` column): the minimum hash of
their shorter substrings. Equal windows have equal minimizers, and adjacent windows usually do too.
A run of adjacent windows with the same minimizer is a *segment*.

1. Windows whose minimizer is unique in the corpus cannot be duplicates. The rest are candidates.
2. Candidate segments are grouped by minimizer and deduplicated, keeping the earliest copy.
3. Minimizers with too many distinct segments are re-split using a longer minimizer, and finally
   the whole window. This keeps groups small even if a passage appears in a third of all documents.
4. A suffix array over each minimizer's segments finds the first occurrence of every window.
5. Any candidate that is not a first occurrence is a duplicate.

Hashes only select what to compare. Equality is always checked on the actual bytes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, union_by_name
from storegauge.llm.rows import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    join_to_documents,
    join_on_row_key,
    select_with_row_key,
    doc_id_sort_key,
    materialize_and_cleanup,
    spans_or_empty,
    text_or_empty,
    with_merged_spans,
)
from storegauge.llm.segments import cut_segments, first_windows
from storegauge.llm.tasks import map_batches, make_scalar_udf
from storegauge.storage.scratch import discard

_RUN_COLUMNS = [*ROW_KEY, "start", "end"]
_RUN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int"


def remove_duplicate_substrings(
    documents: DataFrame, window: int = 100, segments_per_array: int = 32
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    "Earlier" means starting in a document with a lower id, or at a lower offset in the same one.
    Adds ``removed_spans`` (the maximal half-open ranges of removed UTF-8 bytes) and ``kept_bytes``.
    A span boundary may split a character; use ``make_valid_utf8`` to convert the bytes back to text.

    Null, empty and short texts are left intact. Rows with the same id and text count as one
    document and all get the same result. See the package docstring for null ids, empty tables and
    column name conflicts.
    ``segments_per_array`` bounds the work per suffix array and does not affect the result.
    """
    if window < 2:
        raise ValueError("A window must have at least two bytes")
    minimizer_lengths = sorted({max(1, window // 3), 2 * window // 3, window})
    texts = select_with_row_key(
        documents, data=text_or_empty().cast("binary"), base=F.lit(0)
    )
    candidates = _find_candidate_spans(texts, window, minimizer_lengths[0])

    segments_by_level = []
    pending = join_on_row_key(texts, candidates, "inner")
    for anchor_bytes in minimizer_lengths:
        limit = segments_per_array if anchor_bytes < window else float("inf")
        segments_by_level.append(
            _deduplicate_segments(pending, window, anchor_bytes, limit)
        )
        skewed_segments = segments_by_level[-1].filter("crowded")
        if skewed_segments.isEmpty():
            break
        pending = skewed_segments.selectExpr(
            *ROW_KEY, "data", "start AS base", "array(struct(start, end)) AS spans"
        )
    first_occurrences = _find_first_occurrences(
        union_by_name(segments_by_level).filter("NOT crowded"), window
    )
    removed_spans = materialize_and_cleanup(
        _compute_removed_spans(candidates, first_occurrences, window), "removed-spans"
    )
    discard(candidates, *segments_by_level)

    remove_spans_udf = make_scalar_udf(documents.sparkSession, _remove_spans, "binary")
    return (
        join_to_documents(documents, removed_spans)
        .withColumn("removed_spans", spans_or_empty("removed_spans"))
        .withColumn(
            "kept_bytes",
            remove_spans_udf(text_or_empty().cast("binary"), "removed_spans"),
        )
    )


def _find_candidate_spans(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return each document's ``spans`` of window start offsets whose minimizer is repeated."""
    all_windows_expr = f"array(struct(0 AS start, length(data) - {window - 1} AS end))"
    segments = materialize_and_cleanup(
        map_batches(
            texts.withColumn("spans", F.expr(all_windows_expr)),
            partial(
                cut_segments, window=window, anchor_bytes=anchor_bytes, with_data=False
            ),
            f"{_RUN_SCHEMA}, anchor long, recurs boolean",
        ),
        "anchors",
    )
    repeated_minimizers = materialize_and_cleanup(
        _find_repeated_minimizers(segments).select("anchor"), "recurring-anchors"
    )
    segment_bounds = (
        segments.join(repeated_minimizers, "anchor", "left_semi")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("start").alias("starts"), F.collect_set("end").alias("ends"))
    )
    merged = with_merged_spans(segment_bounds, F.col("starts"), F.col("ends"))
    candidates = materialize_and_cleanup(merged.select(*ROW_KEY, "spans"), "suspects")
    discard(segments, repeated_minimizers)
    return candidates


def _find_repeated_minimizers(segments: DataFrame) -> DataFrame:
    """Return the minimizers that occur more than once, with their segment count as ``rivals``."""
    return (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("rivals"), F.bool_or("recurs").alias("recurs"))
        .filter("rivals > 1 OR recurs")
        .drop("recurs")
    )


def _deduplicate_segments(
    df: DataFrame, window: int, anchor_bytes: int, limit: float
) -> DataFrame:
    """Split the spans into segments and keep the earliest copy of each distinct segment.

    ``crowded`` flags segments whose minimizer has more than ``limit`` distinct segments. ``data``
    is null if the minimizer is unique after deduplication, as there is nothing to compare against.
    """
    segments = map_batches(
        df,
        partial(cut_segments, window=window, anchor_bytes=anchor_bytes, with_data=True),
        f"{_RUN_SCHEMA}, anchor long, recurs boolean, data binary",
    )
    distinct_segments = materialize_and_cleanup(
        segments.groupBy("anchor", "recurs", "data")
        .agg(
            F.min(F.struct(doc_id_sort_key().alias("row"), "start", "end")).alias("at")
        )
        .select("at.row.*", "at.start", "at.end", "anchor", "recurs", "data"),
        "segments",
    )
    flagged_segments = materialize_and_cleanup(
        join_hot_keys(
            distinct_segments,
            _find_repeated_minimizers(distinct_segments),
            ["anchor"],
            "left",
        ).select(
            *_RUN_COLUMNS,
            "anchor",
            F.when(F.isnotnull("rivals"), F.col("data")).alias("data"),
            (F.zeroifnull("rivals") > limit).alias("crowded"),
        ),
        "contested-segments",
    )
    discard(distinct_segments)
    return flagged_segments


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    """Return the runs of candidate windows that have no earlier occurrence."""
    sorted_segments = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, "start", "data")
        )
    )
    groups = (
        segments.filter("data IS NOT NULL")
        .groupBy("anchor")
        .agg(
            sorted_segments.alias("segments"), F.sum(F.length("data")).alias("n_bytes")
        )
        # Sort by size so that suffix arrays built in the same batch take a similar number of steps.
        .sortWithinPartitions("n_bytes")
    )
    first_occurrences = map_batches(
        groups, partial(first_windows, window=window), _RUN_SCHEMA
    )
    return first_occurrences.union(
        segments.filter("data IS NULL").select(*_RUN_COLUMNS)
    )


def _compute_removed_spans(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Subtract first occurrences from the candidate spans and extend the rest to whole windows."""
    retained_spans = first_occurrences.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spared")
    )
    joined = join_on_row_key(candidates, retained_spans).withColumn(
        "spared", spans_or_empty("spared")
    )
    start_offsets = F.concat("spans.start", "spared.end")
    end_offsets = F.concat("spans.end", "spared.start")
    extended_ends = F.transform(
        F.array_except(end_offsets, start_offsets), lambda end: end + (window - 1)
    )
    return (
        with_merged_spans(
            joined, F.array_except(start_offsets, end_offsets), extended_ends
        )
        .select(*ROW_KEY, F.col("spans").alias("removed_spans"))
        .filter(F.size("removed_spans") > 0)
    )


def _remove_spans(data: bytes, spans: list[dict]) -> bytes:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(data),
    ]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
