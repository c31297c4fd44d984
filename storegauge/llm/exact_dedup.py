"""Whitespace-insensitive exact deduplication, using a cuckoo-filter index of digests.

A document's *content* is its text with ASCII whitespace removed. The index stores only content
digests. Full content is compared only for index hits, and is bucketed by digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.llm.digest_index import DigestIndex
from storegauge.llm.rows import (
    ROW_KEY,
    count_copies,
    explode_copies,
    join_on_row_key,
    select_kept_documents,
    select_with_row_key,
    doc_id_sort_key,
    filter_documents_by_key,
    materialize_and_cleanup,
    text_or_empty,
)
from storegauge.storage.scratch import discard


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each input row.

    Among rows with equal content, the one whose text has the most code points is kept, with ties
    broken by lowest id. Null, empty and blank texts form one group. Duplicate rows all count
    towards the group size, and exactly one row per group is kept, even if it has no id. Other
    input columns are ignored, and empty input returns no rows.
    """
    return explode_copies(_compute_dedup_decisions(documents)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept AND copy = 0 AS kept", "digest"
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with their original columns."""
    return select_kept_documents(documents, _compute_dedup_decisions(documents))


def digests(documents: DataFrame) -> DataFrame:
    """Compute the digest rows that a ``DigestIndex`` needs to insert or delete these documents."""
    return materialize_and_cleanup(
        count_copies(
            select_with_row_key(documents, digest=_digest(_normalized_content()))
        ),
        "digests",
    )


def append_content(
    documents: DataFrame, table: str, buckets: int, **options: str
) -> None:
    """Append the documents' content to a table bucketed by digest, for ``drop_indexed_duplicates``.

    ``options`` are passed to Spark's writer. Set ``path`` to store the table outside the warehouse.
    """
    content_df = documents.select(_normalized_content().alias("content")).distinct()
    partitioned_df = content_df.withColumn(
        "digest", _digest(F.col("content"))
    ).repartition(buckets, "digest")
    writer = partitioned_df.write.bucketBy(buckets, "digest").sortBy("digest")
    writer.saveAsTable(table, mode="append", **options)


def drop_indexed_duplicates(
    documents: DataFrame, index: DigestIndex, content: DataFrame
) -> DataFrame:
    """Drop documents that duplicate live content in a previously indexed corpus.

    ``index`` determines which digests are live, and its hits are verified against ``content``, the
    table written by ``append_content``. That table may still hold content of deleted documents.
    Null, empty and blank texts count as the same content, duplicate rows are kept or dropped
    together, and an empty index drops nothing.
    """
    digests_df = digests(documents)
    live_hits_df = index.hits(digests_df).join(index.live(), "digest", "left_semi")
    duplicates_df = (
        _with_content(documents, digests_df, live_hits_df)
        .join(content.selectExpr("digest", "content AS stored"), "digest")
        .groupBy(*ROW_KEY)
        .agg(F.bool_or(F.col("content") == F.col("stored")).alias("verified"))
        .filter("verified")
    )
    return filter_documents_by_key(
        documents, materialize_and_cleanup(duplicates_df, "known-rows"), "left_anti"
    )


def _normalized_content() -> Column:
    return F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", "")


def _digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _with_content(
    documents: DataFrame, digests_df: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return a keyed row with ``content`` for each document whose digest is in ``hits``."""
    hit_keys_df = materialize_and_cleanup(
        join_hot_keys(digests_df, hits, ["digest"], "left_semi").select(*ROW_KEY),
        "hit-rows",
    )
    matched_df = filter_documents_by_key(documents, hit_keys_df, "left_semi")
    content_df = select_with_row_key(
        matched_df, n_chars=F.length(text_or_empty()), content=_normalized_content()
    )
    return content_df.withColumn("digest", _digest(F.col("content")))


def _compute_dedup_decisions(documents: DataFrame) -> DataFrame:
    """Return keyed rows with ``copies``, ``digest``, ``keep_id``, ``group_size`` and ``kept``."""
    digests_df = digests(documents)
    index = DigestIndex.empty(documents.sparkSession).insert(digests_df)
    candidates_df = materialize_and_cleanup(
        _with_content(documents, digests_df, index.hits_on_insert()), "hit-content"
    )
    longest_first = F.struct(-F.col("n_chars"), doc_id_sort_key().alias("row"))
    groups_df = candidates_df.groupBy("digest", "content").agg(
        F.min(longest_first)["row"].alias("leader"), F.count("*").alias("group_size")
    )
    members_df = materialize_and_cleanup(
        join_hot_keys(candidates_df, groups_df, ["digest", "content"])
        .select(*ROW_KEY, "leader", "group_size")
        .distinct(),
        "exact-groups",
    )
    discard(index.buckets, candidates_df)
    canonical_key = F.coalesce("leader", doc_id_sort_key())
    return join_on_row_key(digests_df, members_df).select(
        *ROW_KEY,
        "copies",
        "digest",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", "copies").alias("group_size"),
        (canonical_key == doc_id_sort_key()).alias("kept"),
    )
