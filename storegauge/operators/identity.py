"""Cluster unified app ids that are connected by shared store ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.functions.text import is_non_empty
from storegauge.operators.listings import unified_listings
from storegauge.storage.scratch import discard, materialize


def build_identity_clusters(listings: DataFrame) -> DataFrame:
    """Return each unified id with its cluster's lowest id and counts of unified and store ids.

    Two unified ids share an edge when the same store app is listed under both, and a cluster is a
    connected component of that graph. A game mapped into a multi-id cluster has its estimates
    split or double-counted.
    """
    id_pairs = unified_listings(listings).filter(is_non_empty("app_id"))
    id_pairs = id_pairs.selectExpr("app_id", "unified_app_id AS node").distinct()
    # Link each store app's unified ids to the lowest one (a star graph) to avoid all-pairs edges.
    min_ids = id_pairs.groupBy("app_id").agg(F.min("node").alias("neighbour"))
    edges = materialize(
        id_pairs.join(min_ids, "app_id")
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("apps")),
        "id-links",
    )
    # Count each store app once, under its lowest unified id.
    nodes = edges.groupBy("node").agg(
        F.expr("sum(if(node = neighbour, apps, 0)) AS apps")
    )
    members = materialize(
        nodes.join(
            _find_connected_components(edges.select("node", "neighbour")),
            "node",
            "left",
        ).withColumn("component", F.coalesce("component", "node")),
        "id-components",
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("unified_ids"),
        F.sum("apps").alias("store_ids"),
    )
    return join_hot_keys(members, clusters, ["component"]).selectExpr(
        "node AS unified_app_id", "cluster_id", "unified_ids", "store_ids"
    )


def _find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` with a representative of its ``component`` by graph contraction.

    Each iteration merges every node into the node with the lowest hash among itself and its
    neighbours. The hash is salted per iteration, so the graph shrinks by a constant factor
    regardless of its shape, and even a long chain converges in O(log n) iterations.
    """
    contractions, to_discard = [], []
    edges = input_edges.filter("node != neighbour")
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        node_key, neighbour_key = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(contractions))).alias("draw"),
                F.col(endpoint).alias("target"),
            )
            for endpoint in ("node", "neighbour")
        )
        targets = adjacency.groupBy("node").agg(
            F.min(F.least(node_key, neighbour_key))["target"].alias("target")
        )
        contraction = materialize(targets, "id-moves")
        contractions.append(contraction)
        edges = materialize(
            edges.join(contraction, "node")
            .join(contraction.toDF("neighbour", "other"), "neighbour")
            .filter("target != other")
            .selectExpr(
                "least(target, other) AS node", "greatest(target, other) AS neighbour"
            )
            .distinct(),
            "id-edges",
        )
        discard(*to_discard)
        to_discard = [edges]
    labels = input_edges.limit(0).toDF("node", "component")
    for contraction in reversed(contractions):
        joined = join_hot_keys(
            contraction, labels.toDF("target", "component"), ["target"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    labels = materialize(labels, "id-labels")
    discard(*contractions, *to_discard)
    return labels
