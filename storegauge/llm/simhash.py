"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

A *tile* holds a bounded number of distinct fingerprints with the same popcount. Two tiles are
compared all-pairs, using XOR and bit counts in NumPy. Tile pairs whose popcounts differ by more
than the radius cannot contain a match and are pruned.

That alone would still be quadratic, so fingerprints are first hashed into fixed-size buckets
called *panels*, which are then split into tiles. Fingerprints within the radius agree on all bits
under at least one of a few masks, and for each mask those bits are the bucketing key. Every
matching pair therefore shares a panel, so there are no false negatives.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storegauge.functions.frames import join_hot_keys
from storegauge.llm.components import connected_components, find_component_roots
from storegauge.llm.rows import (
    ROW_KEY,
    join_to_documents,
    count_copies,
    select_kept_documents,
    select_with_row_key,
    doc_id_sort_key,
    materialize_and_cleanup,
    text_or_empty,
)
from storegauge.llm.tasks import Batches, map_batches, make_scalar_udf

HASH_SEED = 42

_SHINGLES_PER_BATCH = 50_000
_MAX_BLOCKS_PER_MASK = 3


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the lowest id in its component.

    Documents are connected, directly or transitively, if their fingerprints are within Hamming
    distance ``radius``. Null, empty and blank texts have fingerprint 0 and are matched like any
    other text. Duplicate rows get the same result. ``component_id`` is null only if every id in
    the component is null. See the package docs for empty tables and column name collisions.
    """
    decisions = _compute_dedup_decisions(documents, shingle_words, radius)
    return join_to_documents(
        documents, decisions.select(*ROW_KEY, "fingerprint", "component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the lowest id."""
    return select_kept_documents(
        documents, _compute_dedup_decisions(documents, shingle_words, radius)
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash, whose bits are set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_rows: int = 1024, panel_rows: int = 8192
) -> DataFrame:
    """Return edges (``node``, ``neighbour``) connecting all fingerprints within the Hamming radius.

    Each tile pair emits one star graph per connected component instead of all matching pairs. A
    panel skewed by near duplicates is split into more tiles, whose pairs go to different tasks.
    """
    distinct_fingerprints = materialize_and_cleanup(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    num_panels = max(1, ceil(distinct_fingerprints.count() / panel_rows))
    bucketed = distinct_fingerprints.select(
        "fingerprint",
        F.posexplode(F.lit(build_partition_masks(radius, num_panels))).alias(
            "mask_no", "mask"
        ),
    ).selectExpr(
        "fingerprint",
        f"mask_no * {num_panels}L + pmod(xxhash64(fingerprint & mask), {num_panels}) AS panel",
        "bit_count(fingerprint) AS ones",
    )
    tile_counts = materialize_and_cleanup(
        bucketed.groupBy("panel", "ones").agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        ),
        "tile-counts",
    )
    tiles = materialize_and_cleanup(
        bucketed.join(tile_counts, ["panel", "ones"])
        .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "tiles"))
        .groupBy(F.struct("panel", "ones", "tile").alias("place"))
        .agg(F.collect_list("fingerprint").alias("members")),
        "tiles",
    )
    tile_pairs = (
        tiles.selectExpr(
            "place AS own",
            "members AS own_members",
            "place.panel",
            f"explode(sequence(place.ones, place.ones + {radius})) AS ones",
        )
        .join(tile_counts, ["panel", "ones"])
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .withColumn("place", F.struct("panel", "ones", "tile"))
        .filter("place >= own")
        .join(tiles, "place")
        .select("own_members", "members")
    )
    return map_batches(
        tile_pairs, partial(_compare_tiles, radius=radius), "node long, neighbour long"
    )


def build_partition_masks(radius: int, num_panels: int) -> list[int]:
    """Build bit masks such that, for any ``radius`` bits, at least one mask excludes them all.

    The 64 bits are split into ``radius + k`` blocks, and each mask covers k of them. k is the
    smallest value, up to ``_MAX_BLOCKS_PER_MASK``, that gives enough bits to address every panel.
    """
    for blocks_per_mask in range(1, _MAX_BLOCKS_PER_MASK + 1):
        num_blocks = radius + blocks_per_mask
        if 2 ** (64 // num_blocks * blocks_per_mask) >= num_panels:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        int(np.uint64(sum(mask_blocks)).astype(np.int64))
        for mask_blocks in combinations(blocks, blocks_per_mask)
    ]


def _compare_tiles(batches: Batches, radius: int) -> Batches:
    for batch in batches:
        for left_tile, right_tile in zip(batch["own_members"], batch["members"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(right)
            )
            nodes, roots = find_component_roots(
                left[left_indices], right[right_indices]
            )
            if (is_leaf := nodes != roots).any():
                yield pa.record_batch(
                    {"node": nodes[is_leaf], "neighbour": roots[is_leaf]}
                )


def _compute_dedup_decisions(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return keyed rows with ``copies``, ``fingerprint``, ``component_id`` and ``kept``."""
    fingerprint_udf = make_scalar_udf(
        documents.sparkSession,
        partial(fingerprint, shingle_words=shingle_words),
        "long",
    )
    fingerprints = materialize_and_cleanup(
        count_copies(
            select_with_row_key(
                documents, fingerprint=fingerprint_udf(text_or_empty().cast("binary"))
            )
        ),
        "fingerprints",
    )
    components = connected_components(find_hamming_edges(fingerprints, radius)).toDF(
        "fingerprint", "component"
    )
    members = materialize_and_cleanup(
        join_hot_keys(fingerprints, components, ["fingerprint"], "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "near-groups",
    )
    representatives = members.groupBy("component").agg(
        F.min(doc_id_sort_key()).alias("leader")
    )
    return join_hot_keys(members, representatives, ["component"]).select(
        *ROW_KEY,
        "copies",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (doc_id_sort_key() == F.col("leader")).alias("kept"),
    )
