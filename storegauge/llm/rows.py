"""Helpers for processing narrow projections of documents and joining the results back.

These keyed rows carry ``ROW_KEY`` instead of the text. Input rows with the same id and text share
a key.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, repartition_full_width
from storegauge.storage.scratch import discard, materialize

ROW_KEY = ["doc_id", "text_hash"]
ROW_KEY_SCHEMA = "doc_id long, text_hash long"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COPIES_PER_TASK = 10_000
# Each broadcast key takes about 100 bytes.
_MOST_KEYS_TO_BROADCAST = 1_000_000
# Overhead added to each sampled row's text size, so that a byte limit also bounds the row count.
_ROW_BYTES = 100

# Per session: the number of active writes and the config value from before the first one started.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = Lock()


def materialize_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


def temp_column_name(prefix: str) -> str:
    """Return a unique temporary column name that does not collide with any input column."""
    return f"{prefix}_{uuid4().int}"


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_with_row_key(
    documents: DataFrame, *kept: str, **derived_columns: Column
) -> DataFrame:
    """Select ``ROW_KEY`` and the given columns for each document."""
    return documents.select(
        *_key_columns(),
        *kept,
        *(column.alias(name) for name, column in derived_columns.items()),
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def doc_id_sort_key() -> Column:
    """Return a sort key that orders keyed rows by id, with nulls last."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)


def join_to_documents(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed ``results`` to documents. Non-key result columns replace those of the same name."""
    return _join_on_struct_key(F.struct(*_key_columns()), documents, results, how)


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join like ``join_to_documents``, for a DataFrame that already has the ``ROW_KEY`` columns."""
    return _join_on_struct_key(F.struct(*ROW_KEY), df, results, how)


def filter_documents_by_key(
    documents: DataFrame, keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join on ``keys``. Texts are shuffled only if the keys are too many to broadcast."""
    keys = keys.select(*ROW_KEY)
    can_broadcast = keys.count() <= _MOST_KEYS_TO_BROADCAST
    return join_to_documents(
        documents, F.broadcast(keys) if can_broadcast else keys, how
    )


def select_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one document for each key marked ``kept`` in ``decisions``, regardless of ``copies``."""
    dropped_or_duplicate_keys = materialize_and_cleanup(
        decisions.filter("NOT kept OR copies > 1").select(*ROW_KEY, "kept"),
        "dropped-rows",
    )
    unique_documents = filter_documents_by_key(
        documents, dropped_or_duplicate_keys, "left_anti"
    )
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_documents
    deduplicated = (
        select_with_row_key(
            filter_documents_by_key(documents, duplicate_keys, "left_semi"),
            row=F.struct("*"),
        )
        .groupBy(*ROW_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_documents.union(deduplicated.select("row.*"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times with a 0-based ``copy`` index, across tasks if needed."""
    block_start = F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_TASK}))")
    copy_index = F.expr(
        f"explode(sequence(copy, least(copy + {_COPIES_PER_TASK}, copies) - 1))"
    )
    return (
        repartition_full_width(df.withColumn("copy", block_start))
        .withColumn("copy", copy_index)
        .drop("copies")
    )


def with_prefix_sum(
    df: DataFrame, order: Sequence[Column | str], weight: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight``. The ordering must have no ties.

    Each range partition is summed by its own task, and only the partition totals are broadcast.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()
    )
    local_sums = materialize_and_cleanup(
        partitioned.withColumn("before", prefix_sum(weight, order, within=["range"])),
        "range-totals",
    )
    partition_offsets = (
        local_sums.groupBy("range")
        .agg(F.sum(weight).alias("total"))
        .select("range", prefix_sum("total", ["range"]).alias("carry"))
    )
    return (
        local_sums.join(F.broadcast(partition_offsets), "range")
        .withColumn("before", F.col("before") + F.col("carry"))
        .drop("range", "carry")
    )


def prefix_sum(
    weight: str, order: Sequence[Column | str], within: Sequence[str] = ()
) -> Column:
    """Return the exclusive prefix sum of ``weight`` per group. Each group must fit in one task."""
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(weight).over(running_window) - F.col(weight)


def sample_texts(
    documents: DataFrame, candidates: DataFrame, max_bytes: int
) -> DataFrame:
    """Return a deterministic stratified sample of distinct texts, up to ``max_bytes`` per stratum.

    ``candidates`` are keyed rows with ``n_bytes`` and a low-cardinality ``stratum``. Returns
    ``text``, ``stratum`` and ``weight``, the number of distinct candidates each text represents.
    """
    distinct_candidates = materialize_and_cleanup(
        candidates.withColumn("cost", F.col("n_bytes") + _ROW_BYTES)
        .filter(F.col("cost") <= max_bytes)
        .groupBy("stratum", "text_hash", "cost")
        .agg(F.min("doc_id").alias("doc_id")),
        "sample-candidates",
    )
    stratum_stats = distinct_candidates.groupBy("stratum").agg(
        F.sum("cost").alias("total"), F.count("*").alias("texts")
    )
    # Presample about twice the byte limit so that only a few rows need to be sorted.
    presampled = (
        distinct_candidates.join(F.broadcast(stratum_stats), "stratum")
        .withColumn("draw", F.pmod(F.xxhash64("text_hash"), F.lit(2**52)) / 2**52)
        .filter(F.col("draw") * F.col("total") <= 2 * max_bytes)
    )
    cumulative_costs = with_prefix_sum(
        presampled, ["stratum", "draw", "text_hash"], "cost"
    )
    stratum_offsets = cumulative_costs.groupBy("stratum").agg(
        F.min("before").alias("start")
    )
    within_budget = cumulative_costs.join(
        F.broadcast(stratum_offsets), "stratum"
    ).filter(F.col("before") - F.col("start") + F.col("cost") <= max_bytes)
    sampled_keys = within_budget.join(
        F.broadcast(within_budget.groupBy("stratum").count()), "stratum"
    ).selectExpr(*ROW_KEY, "stratum", "texts / count AS weight")
    texts = join_to_documents(
        documents.select("doc_id", "text"), F.broadcast(sampled_keys), "inner"
    )
    sample = materialize_and_cleanup(
        texts.select(text_or_empty().alias("text"), "stratum", "weight").distinct(),
        "sample",
    )
    discard(distinct_candidates)
    return sample


def with_merged_spans(df: DataFrame, starts: Column, ends: Column) -> DataFrame:
    """Add ``spans``, the sorted union of the half-open intervals given by ``starts`` and ``ends``.

    With both arrays sorted, a merged span ends wherever the next start exceeds the current end.
    """
    sorted_bounds = computed_once(
        df, opens=F.sort_array(starts), closes=F.sort_array(ends)
    )
    spans_sql = """zip_with(
        filter(opens, (at, i) -> coalesce(at > get(closes, i - 1), true)),
        filter(closes, (at, i) -> coalesce(at < get(opens, i + 1), true)),
        (opening, closing) -> named_struct('start', opening, 'end', closing))"""
    return sorted_bounds.withColumn("spans", F.expr(spans_sql)).drop("opens", "closes")


def spans_or_empty(name: str) -> Column:
    return F.coalesce(name, F.array().cast("array<struct<start:int,end:int>>"))


def total_span_length(spans_col: str) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The config is session-wide, so concurrent writes are reference-counted and the last one to
    finish restores the original value.
    """
    with _shuffle_cleanup_lock:
        active_writes, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _shuffle_cleanup_state[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            active_writes, original_value = _shuffle_cleanup_state.pop(spark)
            if active_writes > 1:
                _shuffle_cleanup_state[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _join_on_struct_key(
    left_key: Column, df: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join on a struct key. Struct fields compare null-safely, so rows with a null id also match."""
    join_key = temp_column_name("key")
    value_columns = [name for name in results.columns if name not in ROW_KEY]
    return (
        df.withColumn(join_key, left_key)
        .drop(*value_columns)
        .join(
            results.select(F.struct(*ROW_KEY).alias(join_key), *value_columns),
            join_key,
            how,
        )
        .drop(join_key)
    )
