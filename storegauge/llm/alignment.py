"""Token alignment between two tokenizers, A and B, applied to the same text.

Each token is a byte interval of the text. Merging the overlapping intervals from both tokenizers
gives *groups*: the shortest spans that both cover with whole tokens. A *link* is an overlapping
pair of an A token and a B token. Groups are used to transfer labels or log-probabilities between
models, and corpus-wide link counts identify the best matching B token for each A token.

An alignment is stored as three binary columns. ``a_ids`` and ``b_ids`` hold little-endian unsigned
32-bit ids. ``steps`` has one byte per link, in text order, indicating which side advances to its
next token: 1 for A, 2 for B, and 3 for both, which starts a new group.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.llm.rows import temp_column_name, materialize_and_cleanup
from storegauge.llm.tasks import Batches, make_batch_udf, map_batches
from storegauge.llm.tokenizing import ID_TYPE, valid_utf8_text
from storegauge.llm.vocabularies import (
    TokenCodec,
    Vocabulary,
    concat_binary_parts,
    pack_binary_array,
    unpack_binary_array,
)
from storegauge.storage.scratch import new_scratch_path

ALIGNMENT_COLUMNS = ["a_ids", "b_ids", "steps"]
NEXT_A, NEXT_B, NEXT_GROUP = 1, 2, 3

_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long,
    a_ids binary, b_ids binary, steps binary"""
_AGREEMENT_SCHEMA = "struct<n_best:long,count_sum:long,rare:array<long>>"
_PAIR_KEY_SQL = "shiftleft(a_id, 32) | b_id AS pair"
# Encoding is faster on large batches; array operations are faster when they fit in the CPU cache.
_BYTES_AT_ONCE = 2_000_000
_VALUES_AT_ONCE = 60_000
# Id prefixes in formatted groups: at the start, within a list, before a B list, before an A list.
_SEPARATORS = ["", ",", "|", ";"]


def align_tokens(documents: DataFrame, a: Vocabulary, b: Vocabulary) -> DataFrame:
    """Return ``doc_id``, the alignment, ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` per row.

    Both tokenizers encode the full text with a leading space. A text has no tokens if it is null
    or empty, or if either tokenizer fails to round-trip its bytes exactly. Duplicate rows are each
    aligned, other columns are ignored, and empty input produces no rows. The result is written to
    scratch storage because both counting and scoring read it.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), valid_utf8_text())
    path = new_scratch_path(spark, "alignments")
    aligned = map_batches(texts, partial(_align_batches, a=a, b=b), _SCHEMA)
    aligned.write.option("parquet.block.size", 8 * 2**20).parquet(
        path, compression="zstd"
    )
    return spark.read.schema(_SCHEMA).parquet(path)


def link_counts(alignments: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows) that link each ``a_id`` and ``b_id`` pair. ``is_best`` flags
    the pairs with the highest count for their A id, including ties."""
    partial_counts = map_batches(
        alignments.select(*ALIGNMENT_COLUMNS),
        _count_pairs,
        "a_id long, b_id long, documents long",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    # Window partitions are bounded: an A id has at most one row per entry of B's vocabulary.
    max_count = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize_and_cleanup(
        counts.withColumn("is_best", F.col("documents") == max_count), "link-counts"
    )


def score_link_agreement(
    alignments: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1_000_000
) -> DataFrame:
    """Replace each alignment with scores for how common its links are, based on ``counts``.

    ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the
    sum of the pair counts over all links. Pairs missing from ``counts`` contribute to neither.
    Other columns are preserved.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast and looked up map-side.
    Only the remaining links go through a shuffle join, so that join has no hot keys.
    """
    spark = alignments.sparkSession
    row_id_col = temp_column_name("row")
    lookup_col = temp_column_name("found")
    frequent = spark.sparkContext.broadcast(
        _collect_frequent_pairs(counts, max_broadcast_pairs)
    )
    lookup_udf = make_batch_udf(
        spark,
        partial(_apply_in_chunks, partial(_lookup_pair_counts, frequent)),
        _AGREEMENT_SCHEMA,
    )
    scored = alignments.withColumns(
        {
            lookup_col: lookup_udf(*ALIGNMENT_COLUMNS),
            row_id_col: F.monotonically_increasing_id(),
        }
    )
    scored = materialize_and_cleanup(
        scored.drop(*ALIGNMENT_COLUMNS, "n_best", "count_sum"), "link-scores"
    )
    rare_scores = (
        scored.select(row_id_col, F.explode(f"{lookup_col}.rare").alias("pair"))
        .transform(
            join_hot_keys,
            counts.selectExpr(_PAIR_KEY_SQL, "documents", "is_best"),
            ["pair"],
        )
        .groupBy(row_id_col)
        .agg(
            F.count_if("is_best").alias("n_best"), F.sum("documents").alias("count_sum")
        )
    )
    totals = {
        name: F.col(lookup_col)[name] + F.zeroifnull(name)
        for name in ("n_best", "count_sum")
    }
    return (
        scored.join(rare_scores, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, lookup_col)
    )


def format_alignment_groups(spark: SparkSession) -> Column:
    """Format the groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids; empty if there are no tokens."""
    return make_batch_udf(spark, partial(_apply_in_chunks, _format_groups), "string")(
        *ALIGNMENT_COLUMNS
    )


def coalesce_intervals(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``steps`` and link start offsets for two tokenizations of the same bytes."""
    ends = np.concatenate([a_sizes.cumsum(), b_sizes.cumsum()])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    sides = np.uint8([NEXT_A, NEXT_B]).repeat([len(a_sizes), len(b_sizes)])
    order = np.lexsort((sides, starts))
    starts, steps = starts[order], sides[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = starts >= np.append(0, running_max_end)[:-1]
    # Each token after a group's first overlaps the other side's latest token, forming one link.
    steps[np.flatnonzero(is_group_start) + 1] = NEXT_GROUP
    link_indices = np.flatnonzero(~is_group_start)
    return steps[link_indices], starts[link_indices]


def _chunk_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    """Return slices that split a binary array into chunks of roughly ``limit`` bytes."""
    chunk_ids = pc.binary_length(values).to_numpy().cumsum() // limit
    return starmap(
        slice, pairwise([0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(values)])
    )


def _apply_in_chunks(
    function: Callable[..., pa.Array], *alignment: pa.Array
) -> pa.Array:
    chunks = _chunk_slices(alignment[-1], _VALUES_AT_ONCE)
    return pa.concat_arrays(
        [function(*(column[chunk] for column in alignment)) for chunk in chunks]
    )


def _align_batches(batches: Batches, a: Vocabulary, b: Vocabulary) -> Batches:
    codecs = a.speller(), b.speller()
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch["text"], _BYTES_AT_ONCE)
    ):
        texts = rows["text"].cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        encoded = [codec.encode(prefixed) for codec in codecs]
        for chunk in _chunk_slices(prefixed, _VALUES_AT_ONCE):
            aligned = _aligned(prefixed[chunk], codecs, [ids[chunk] for ids in encoded])
            yield pa.record_batch({"doc_id": rows["doc_id"][chunk]} | aligned)


def _aligned(
    texts: pa.Array, codecs: Sequence[TokenCodec], encoded: Sequence[pa.Array]
) -> dict:
    """Align all texts as one concatenated sequence, since no token crosses a text boundary."""
    is_lossless = np.logical_and(*map(partial(_is_round_trip, texts), codecs, encoded))
    (a_ids, a_bounds), (b_ids, b_bounds) = (
        unpack_binary_array(pc.if_else(is_lossless, packed_ids, b""), ID_TYPE)
        for packed_ids in encoded
    )
    a_sizes, b_sizes = (
        pc.binary_length(codec.spellings).to_numpy() for codec in codecs
    )
    steps, starts = coalesce_intervals(a_sizes.take(a_ids), b_sizes.take(b_ids))
    text_sizes = pc.binary_length(texts).to_numpy() * is_lossless
    bounds = starts.searchsorted(np.append(0, text_sizes.cumsum()))
    n_a, n_b, n_links = map(np.diff, (a_bounds, b_bounds, bounds))
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a + n_b - n_links,
        "n_links": n_links,
        "a_ids": pack_binary_array(a_ids, a_bounds),
        "b_ids": pack_binary_array(b_ids, b_bounds),
        "steps": pack_binary_array(steps, bounds),
    }


def _is_round_trip(
    texts: pa.Array, speller: TokenCodec, encoded: pa.Array
) -> np.ndarray:
    ids, bounds = unpack_binary_array(encoded, ID_TYPE)
    return np.array(
        pc.equal(concat_binary_parts(speller.spellings.take(ids), bounds), texts), bool
    )


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, values.cumsum(dtype=np.int64))[bounds])


def _decode_links(
    a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the distinct id pairs in a batch of alignments, each link's index into those pairs,
    and the offsets that delimit each alignment's links."""
    step_codes, bounds = unpack_binary_array(steps)
    a_id = unpack_binary_array(a_ids, ID_TYPE)[0][(step_codes != NEXT_B).cumsum() - 1]
    b_id = unpack_binary_array(b_ids, ID_TYPE)[0][(step_codes != NEXT_A).cumsum() - 1]
    pairs = pa.array(a_id.astype(np.int64) << 32 | b_id).dictionary_encode()
    return pairs.dictionary.to_numpy(), pairs.indices.to_numpy(), bounds


def _count_pairs(batches: Batches) -> Batches:
    for batch in batches:
        counts = _apply_in_chunks(
            _distinct_pairs_per_row, *batch.columns
        ).value_counts()
        pairs, doc_counts = (column.to_numpy() for column in counts.flatten())
        yield pa.record_batch(
            {"a_id": pairs >> 32, "b_id": pairs & 0xFFFFFFFF, "documents": doc_counts}
        )


def _distinct_pairs_per_row(*alignment: pa.Array) -> pa.Array:
    pairs, pair_indices, bounds = _decode_links(*alignment)
    row_pair_keys = np.sort(
        np.arange(len(bounds) - 1).repeat(np.diff(bounds)) << 32 | pair_indices
    )
    return pa.array(
        pairs.take(
            row_pair_keys.compress(np.diff(row_pair_keys, prepend=-1) > 0) & 0xFFFFFFFF
        )
    )


def _collect_frequent_pairs(counts: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """Collect the sorted pairs and their counts, using the lowest power-of-two count cutoff that
    keeps at most ``limit`` pairs. A trailing sentinel keeps every binary search in bounds.
    """
    banded = counts.withColumn("band", F.floor(F.log2("documents")))
    min_band, total = 64, 0
    for band, num_pairs in sorted(
        banded.groupBy("band").count().collect(), reverse=True
    ):
        total += num_pairs
        if total <= limit:
            min_band = band
    frequent_pairs = banded.filter(F.col("band") >= min_band).selectExpr(
        _PAIR_KEY_SQL, "documents", "is_best"
    )
    table = frequent_pairs.toArrow().sort_by("pair")
    sentinels = {"pair": 2**63 - 1, "documents": 0, "is_best": False}
    return {
        name: np.append(table[name].to_numpy(), sentinel)
        for name, sentinel in sentinels.items()
    }


def _lookup_pair_counts(frequent: Broadcast, *alignment: pa.Array) -> pa.Array:
    table = frequent.value
    pairs, pair_indices, bounds = _decode_links(*alignment)
    positions = table["pair"].searchsorted(pairs)
    is_frequent = table["pair"][positions] == pairs
    n_best, count_sum = (
        _segment_sums((table[name][positions] * is_frequent)[pair_indices], bounds)
        for name in ("is_best", "documents")
    )
    rare_links = np.flatnonzero(~is_frequent[pair_indices])
    offsets = rare_links.searchsorted(bounds).astype(np.int32)
    rare_pairs = pa.ListArray.from_arrays(offsets, pairs[pair_indices[rare_links]])
    return pa.StructArray.from_arrays(
        [n_best, count_sum, rare_pairs], ["n_best", "count_sum", "rare"]
    )


def _format_groups(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
    step_codes, _ = unpack_binary_array(steps)
    (a, a_bounds), (b, b_bounds) = unpack_binary_array(
        a_ids, ID_TYPE
    ), unpack_binary_array(b_ids, ID_TYPE)
    first_links = np.append(
        np.flatnonzero(step_codes != NEXT_B), np.flatnonzero(step_codes != NEXT_A)
    )
    is_group_start = step_codes == NEXT_GROUP
    group_separators = np.uint8(
        [_SEPARATORS.index(";"), _SEPARATORS.index("|")]
    ).repeat([len(a), len(b)])
    separators = np.where(
        is_group_start[first_links], group_separators, _SEPARATORS.index(",")
    )
    separators[a_bounds[a_bounds < len(a)]] = _SEPARATORS.index("")
    ids = np.concatenate([a, b])
    group_order = is_group_start.cumsum(dtype=np.int32)[first_links].argsort(
        kind="stable"
    )
    id_strings = _prefixed_id_strings(int(ids.max(initial=0)).bit_length())
    parts = id_strings.take((ids * len(_SEPARATORS) + separators)[group_order])
    return concat_binary_parts(parts, a_bounds + b_bounds).view(pa.string())


@cache
def _prefixed_id_strings(bits: int) -> pa.Array:
    return pa.array(
        [
            f"{separator}{token_id}"
            for token_id in range(2**bits)
            for separator in _SEPARATORS
        ]
    )
