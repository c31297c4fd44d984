from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storegauge.llm import digest_index, exact_dedup
from storegauge.llm.cuckoo import CuckooFilter
from storegauge.llm.digest_index import DigestIndex
from tests.helpers import make_df
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    with_clashing_columns,
)

DIGESTS = [sha256(str(i).encode()).digest() for i in range(30_000)]
RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def make_digest_changes(spark, digests):
    return make_df(
        spark, "digest binary, copies long", [(digest, 1) for digest in digests]
    )


def test_filter_has_no_false_negatives_few_false_positives_and_supports_removal():
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(DIGESTS[:7000])))
    assert cuckoo_filter.nests == 2048
    assert all(digest in cuckoo_filter for digest in DIGESTS[:7000])
    assert sum(digest in cuckoo_filter for digest in DIGESTS[7000:]) < 12
    for digest in DIGESTS[:3000]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in DIGESTS[3000:7000])
    assert sum(digest in cuckoo_filter for digest in DIGESTS[:3000]) < 4


def test_index_supports_resize_delete_and_save_load_round_trip(spark, tmp_path):
    small_index = DigestIndex.empty(spark, keys_per_bucket=100).insert(
        make_digest_changes(spark, DIGESTS[:700])
    )
    large_index = small_index.insert(make_digest_changes(spark, DIGESTS[600:2000]))
    assert large_index.bucket_count > small_index.bucket_count
    large_index.delete(
        make_digest_changes(spark, DIGESTS[500:650] + DIGESTS[-5:])
    ).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    expected = Counter(DIGESTS[:500] + DIGESTS[650:700] + DIGESTS[600:2000])
    assert dict(index.live().collect()) == expected
    hits = {
        row.digest
        for row in index.hits(make_digest_changes(spark, DIGESTS[:3000])).collect()
    }
    assert hits >= set(expected) and len(hits) < len(expected) + 3


def test_delete_preserves_other_digest_with_same_fingerprint(spark):
    colliding_digests = [DIGESTS[0][:10] + bytes([suffix]) for suffix in range(3)]
    index = DigestIndex(DigestIndex.empty(spark).buckets, 1, 100).insert(
        make_digest_changes(spark, colliding_digests[:2])
    )
    index = index.delete(
        make_digest_changes(spark, [colliding_digests[0], colliding_digests[2]])
    )
    assert dict(index.live().collect()) == {colliding_digests[1]: 1}
    assert index.hits(make_digest_changes(spark, colliding_digests[1:2])).count() == 1


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "a b"), (3, "a\t\x0bb"), (2, " ab\n"), (4, "A b"), (5, "a\u00a0b")]
    assert set(
        bag(
            exact_dedup.find_exact_duplicates(make_documents(spark, rows)),
            *RESULT_COLUMNS,
        )
    ) == {
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
    }


@pytest.mark.parametrize(
    ("answer", "keep_ids"), [(True, [3, 2, 3]), (False, [1, 2, 3])]
)
def test_filter_selects_candidates_and_content_confirms_duplicates(
    spark, monkeypatch, answer, keep_ids
):
    class StubFilter(CuckooFilter):
        def __contains__(self, digest):
            return answer

    monkeypatch.setattr(digest_index, "CuckooFilter", StubFilter)
    documents_df = make_documents(spark, [(1, "one"), (2, "two"), (3, "o n e")])
    actual = sorted(exact_dedup.find_exact_duplicates(documents_df).collect())
    assert [row.keep_id for row in actual] == keep_ids


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda content: F.lit(DIGESTS[0]))
    documents_df = make_documents(spark, [(1, "one"), (2, "two"), (3, "o n e")])
    assert set(bag(exact_dedup.drop_exact_duplicates(documents_df))) == {
        (2, "two"),
        (3, "o n e"),
    }


def test_deduplicates_new_documents_against_live_index_entries(spark, tmp_path):
    existing_df = make_documents(spark, [(1, "stays live"), (2, "taken down")])
    index = DigestIndex.empty(spark).insert(exact_dedup.digests(existing_df))
    index = index.delete(exact_dedup.digests(existing_df.filter("doc_id = 2")))
    spark.sql(f"CREATE DATABASE dedup_test LOCATION '{tmp_path}'")
    exact_dedup.append_content(existing_df, "dedup_test.content", buckets=4)
    new_df = make_documents(
        spark, [(3, "stays\nlive"), (4, "taken down"), (5, "unseen")]
    )
    deduped_df = exact_dedup.drop_indexed_duplicates(
        new_df, index, spark.table("dedup_test.content")
    )
    assert bag(deduped_df, "doc_id") == {(4,): 1, (5,): 1}


def test_edge_case_rows(spark):
    documents_df = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    expected = [(doc_id, 902, 4, doc_id == 902) for doc_id in (900, 901, 902, None)]
    expected += [
        (doc_id, doc_id, 1, True) for doc_id in (903, 904, 906, 906, -(2**63), None)
    ]
    expected += [(905, 905, 2, True), (905, 905, 2, False)]
    assert bag(
        exact_dedup.find_exact_duplicates(documents_df), *RESULT_COLUMNS
    ) == Counter(expected)
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert bag(deduped_df, "doc_id", "kept") == Counter(
        (row[0], "mine") for row in expected if row[3]
    )


def test_empty_table(spark):
    assert not exact_dedup.find_exact_duplicates(make_documents(spark, [])).collect()
