"""Connected components of a graph with 64-bit node ids, computed by graph contraction."""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.llm.rows import materialize_and_cleanup
from storegauge.llm.tasks import Batches, batch_by_weight, map_batches
from storegauge.storage.scratch import discard

# Must be odd, so that multiplying by any power of it is a bijection on 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label both endpoints of each edge (``node``, ``neighbour``) with a component representative.

    In each pass, every task finds the local components of a bounded number of edges, each node is
    mapped to the lowest-hash root that any task found for it, and the resulting self-loops are
    dropped. The hash changes on every pass, so even a long chain needs only a logarithmic number
    of passes. Returns ``node`` and ``component``.
    """
    edges = materialize_and_cleanup(edges.filter("node != neighbour"), "links")
    mappings = []
    while num_edges := edges.count():
        merge = partial(_merge_locally, pass_no=len(mappings) + 1, limit=links_per_task)
        local_roots = map_batches(
            edges.coalesce(ceil(num_edges / links_per_task)),
            merge,
            "node long, target long, draw long",
        )
        min_roots = local_roots.groupBy("node").agg(
            F.min_by("target", "draw").alias("target")
        )
        mapping = materialize_and_cleanup(min_roots, "moves")
        mappings.append(mapping)
        contracted = materialize_and_cleanup(
            edges.join(mapping, "node")
            .join(mapping.toDF("neighbour", "other"), "neighbour")
            .filter("target != other")
            .selectExpr(
                "least(target, other) AS node", "greatest(target, other) AS neighbour"
            )
            .distinct(),
            "links",
        )
        discard(edges)
        edges = contracted
    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_hot_keys(
            mapping, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return labels


def find_component_roots(
    left: np.ndarray, right: np.ndarray, multiplier: np.int64 = np.int64(1)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes and each one's root: the lowest-hash node in its component."""
    endpoints = np.concatenate([left, right])
    _, first_indices, node_indices = np.unique(
        endpoints * multiplier, return_index=True, return_inverse=True
    )
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(first_indices))
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return endpoints[first_indices], endpoints[first_indices[root]]


def _merge_locally(batches: Batches, pass_no: int, limit: int) -> Batches:
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, pass_no, 2**64)).astype(np.int64)
    for batch_group in batch_by_weight(batches, limit):
        edges = pa.Table.from_batches(batch_group)
        nodes, roots = find_component_roots(
            edges["node"].to_numpy(), edges["neighbour"].to_numpy(), multiplier
        )
        yield pa.record_batch(
            {"node": nodes, "target": roots, "draw": roots * multiplier}
        )
