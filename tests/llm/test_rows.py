"""Tests for the row helpers shared by all operators."""

from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import functions as F

from storegauge.llm import rows
from storegauge.llm.licenses import scan_licenses
from storegauge.llm.sharding import assign_shards
from tests.helpers import session_setting
from tests.llm.corpus import (
    bag,
    make_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_random_text,
)


def test_prefix_sum_spans_range_partitions(spark):
    weights_df = spark.range(500).selectExpr(
        "499 - id AS place", "(499 - id) % 7 AS weight"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = sorted(rows.with_prefix_sum(weights_df, ["place"], "weight").collect())
    assert [row.before for row in actual] == [
        0,
        *accumulate(position % 7 for position in range(499)),
    ]


def test_sample_is_bounded_weighted_and_independent_of_partitioning(spark):
    texts = [
        (doc_id, generate_random_text(doc_id, 14) + "!!!") for doc_id in range(300)
    ] + [(300, generate_random_text(0, 9000))]
    documents = make_documents(spark, texts + [(None, texts[0][1])] * 5000)

    def sample(df):
        is_rare = F.coalesce(F.col("doc_id") >= 295, F.lit(False))
        sizes_df = rows.select_with_row_key(
            df, n_bytes=F.octet_length("text"), stratum=is_rare
        )
        return rows.sample_texts(df, sizes_df, max_bytes=59 * 200)

    baseline_df = sample(documents)
    assert bag(baseline_df, "stratum", "weight") == {(False, 5): 59, (True, 1): 5}
    assert bag(sample(documents.repartition(3))) == bag(baseline_df)


def test_filter_by_key_matches_for_broadcast_and_shuffle_joins(spark, monkeypatch):
    documents = make_documents(spark, make_edge_case_rows())
    keys_df = rows.select_with_row_key(documents.filter("coalesce(doc_id, 905) = 905"))
    results_by_broadcast = {}
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for limit in (0, 100):
            monkeypatch.setattr(rows, "_MOST_KEYS_TO_BROADCAST", limit)
            unmatched_df = rows.filter_documents_by_key(documents, keys_df, "left_anti")
            results_by_broadcast["Broadcast" in get_physical_plan(unmatched_df)] = bag(
                unmatched_df
            )
    assert (
        results_by_broadcast[True]
        == results_by_broadcast[False]
        == bag(documents.filter("doc_id != 905"))
    )


def test_nested_columns_are_preserved(spark):
    documents = make_documents(spark, [(1, "a"), (1, "a"), (2, "b")]).selectExpr(
        "*",
        "map('k', doc_id) AS tags",
        "named_struct('text', text, 'more', array(1)) AS origin",
    )
    keep_flags_df = rows.count_copies(
        rows.select_with_row_key(documents, kept=F.lit(True))
    )
    nested_columns = ("origin.text", "tags.k")
    assert bag(
        rows.select_kept_documents(documents, keep_flags_df), *nested_columns
    ) == {("a", 1): 1, ("b", 2): 1}
    for result in (scan_licenses(documents), assign_shards(documents, 2)):
        assert bag(result, *nested_columns) == bag(documents, *nested_columns)


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    first = rows._shuffle_cleanup_enabled(spark)
    second = rows._shuffle_cleanup_enabled(spark)
    with session_setting(spark, rows._SHUFFLE_CLEANUP_CONF, "false"):
        with ExitStack() as stack:
            with first:
                stack.enter_context(second)
            assert spark.conf.get(rows._SHUFFLE_CLEANUP_CONF) == "true"
        assert spark.conf.get(rows._SHUFFLE_CLEANUP_CONF) == "false"
