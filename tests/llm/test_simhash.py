import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from storegauge.llm import queries, simhash
from storegauge.llm.components import connected_components
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    generate_random_text,
    read_sample_rows,
    with_clashing_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hash_bits = [
        f"{xxh64_intdigest(b' '.join(shingle), seed=42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * bit_column.count("1") > len(hash_bits)]
            for bit_column in zip(*hash_bits)
        ),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_radius(values, radius):
    pairs = combinations(set(values), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ONE\x0btwo",
        "a b c d",
        "É é\u00a0x\x1cy z",
        generate_random_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "panels"), [(0, 9), (3, 1), (3, 10**6), (3, 10**9), (5, 10**4)]
)
def test_at_least_one_partition_mask_excludes_all_flipped_bits(radius, panels):
    masks = simhash.build_partition_masks(radius, panels)
    rng = random.Random(2)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & flipped_bits for mask in masks)


def test_tiling_preserves_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1]
    for i in range(900):
        base_value = values[0] if i % 3 == 0 else rng.choice(values)
        values.append(
            base_value
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = [value - 2**63 for value in values]
    fingerprints_df = make_df(spark, "fingerprint long", [(value,) for value in values])
    edges = simhash.find_hamming_edges(
        fingerprints_df, radius=3, tile_rows=8, panel_rows=50
    ).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_radius(values, 3)
    )
    clique_df = make_df(spark, "fingerprint long", [(1 << bit,) for bit in range(60)])
    assert simhash.find_hamming_edges(clique_df, radius=3).distinct().count() == 59


def test_connected_components_of_chain_and_star_spanning_partitions(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (9999, leaf) for leaf in range(500, 700)
    ]
    edges += [(-1, -2), (800, 800)]
    edges_df = make_df(spark, "node long, neighbour long", edges).repartition(8)
    labels = connected_components(edges_df, links_per_task=60).collect()
    nodes = {node for edge in edges[:-1] for node in edge}
    assert len(labels) == len(nodes)
    assert find_connected_components(nodes, labels) == find_connected_components(
        nodes, edges[:-1]
    )


def test_query_matches_brute_force(spark, data_root):
    rows = read_sample_rows(data_root / "sf0.001", "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(component))
        for component in find_connected_components(fingerprints, edges)
        for doc_id in component
    ]
    assert edges
    result = queries.near_duplicate_groups(spark, str(data_root / "sf0.001"))
    assert bag(result) == Counter(expected)


def test_edge_case_rows(spark):
    documents = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    self_labelled = [
        (doc_id, doc_id) for doc_id in (903, 904, 905, 905, 906, 906, -(2**63), None)
    ]
    blank_component = [(doc_id, 900) for doc_id in (900, 901, 902, None)]
    result = simhash.find_near_duplicates(documents)
    assert bag(result, "doc_id", "component_id") == Counter(
        self_labelled + blank_component
    )
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected_ids = [900, 903, 904, 905, 906, 906, -(2**63), None]
    assert bag(deduplicated_df, "doc_id", "fingerprint") == Counter(
        (doc_id, "mine") for doc_id in expected_ids
    )


def test_empty_table(spark):
    assert not simhash.find_near_duplicates(make_documents(spark, [])).collect()
