"""DataFrame utilities for deduplication, null-safe and skewed joins, and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate ratio of in-memory size (in a sort or hash table) to on-disk size.
_MEMORY_EXPANSION_FACTOR = 16
# The size Spark reports for a source whose size it cannot estimate.
_UNKNOWN_SIZE = 2**63 - 1
# Number of 64-bit words in the Bloom filter. Caps the broadcast at 4 MB, including word indices.
_BLOOM_FILTER_WORDS = 2**18


def latest_per_key(
    rows: DataFrame, key: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order``. ``copies`` is the key's row count.

    Uses an aggregate instead of a window, so partial aggregation reduces even a heavily skewed
    key to one row per task before the shuffle.
    """
    non_key_columns = [name for name in rows.columns if name not in key]
    latest_row = F.max_by(F.struct(*non_key_columns), F.struct(*order))
    return (
        rows.groupBy(*key)
        .agg(latest_row.alias("winner"), F.count("*").alias("copies"))
        .select(*key, "winner.*", "copies")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(join_condition), how)
    return joined.drop(*aliases.values())


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a standard equi-join where ``rows`` may be heavily skewed on the join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the partitioning. Aggregating by the join key, either on the lookup just
    before the join or on the result, would silently prevent that. A null-safe join avoids this
    because it shuffles on a derived expression.
    """
    return join_null_safe(rows, lookup.dropna(subset=list(key)), key, how)


def prefilter_with_semi_join(
    aggregated_df: DataFrame, filter_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a large aggregate before an inner join with a fixed-size table, such as the rules.

    Spark cannot push an inner join below an aggregate, but it does push down a semi join if the
    other side can be broadcast. Only the matching rows are then shuffled.
    """
    return aggregated_df.join(filter_df, list(key), "left_semi")


def prefilter_with_bloom(rows: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
    """Prefilter rows before an inner join with a selective lookup that is too large to broadcast.

    A fixed-size Bloom filter of the lookup's keys drops most unmatched rows during the scan. There
    are no false negatives, and the join removes the false positives. Input that fits in one task
    is returned unchanged, since the filter would cost more than it saves.
    """
    if _fits_broadcast(lookup) or not _estimate_partition_count(rows):
        return rows
    bit_index = f"pmod(xxhash64(`{column}`), {64 * _BLOOM_FILTER_WORDS})"
    word_index = F.expr(f"{bit_index} div 64")
    bit_mask = F.expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bloom_filter), is_set, "left_semi")


def join_salted(
    left: DataFrame, right: DataFrame, key: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted inner join, spreading each key's left rows across tasks by ``salt_by``.

    AQE already splits a skewed key when its input is large. Use this when the input is modest but
    a single key may produce a large output. Each key gets a share of the shuffle partitions
    proportional to its share of the left rows, so right rows are replicated only for hot keys.
    """
    key_fraction = F.col("count") / left.agg(F.count("*")).scalar()
    num_salts = F.ceil(key_fraction * get_shuffle_partitions(left.sparkSession)).alias(
        "_salts"
    )
    salt_counts = left.groupBy(*key).count().select(*key, num_salts)
    salted_left = join_hot_keys(left, salt_counts, key).withColumn(
        "_salt", F.pmod(F.hash(salt_by), "_salts")
    )
    replicated_right = right.join(salt_counts, list(key)).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) _salt"
    )
    salted_key = [*key, "_salt", "_salts"]
    return (
        repartition_full_width(salted_left, *salted_key)
        .join(replicated_right, salted_key)
        .drop("_salt", "_salts")
    )


def broadcast_if_small(rows: DataFrame, limit_bytes: int = 2**20) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is within ``limit_bytes``."""
    size_bytes = int(rows._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return F.broadcast(rows) if size_bytes <= limit_bytes else rows


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, so that each is evaluated only once.

    Predicate pushdown inlines a regular column's expression into every filter, which would repeat
    the work for each one. Spark cannot inline the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def repartition_full_width(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` ahead of compute-intensive work.

    The partition count is explicit so that AQE does not coalesce the partitions by size.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *key)


def partitioned_to_fit(rows: DataFrame, *key: str) -> DataFrame:
    """Hash-partition by key into enough partitions for each to fit in memory.

    AQE coalesces small partitions but never splits those of an aggregate, so with a fixed
    partition count each task grows with the table until it spills. Here the count scales with the
    source file size, targeting about ``spark.sql.files.maxPartitionBytes`` of in-memory data per
    task. Aggregates whose grouping columns include the key reuse this shuffle. Input that fits in
    one task is returned unchanged.
    """
    num_partitions = _estimate_partition_count(rows)
    return rows.repartition(num_partitions, *key) if num_partitions else rows


def repartition_by_range_to_fit(rows: DataFrame, *key: str) -> DataFrame:
    """Like ``partitioned_to_fit``, but range-partition by key, even when the input is small."""
    num_partitions = _estimate_partition_count(rows)
    return (
        rows.repartitionByRange(num_partitions, *key)
        if num_partitions
        else rows.repartitionByRange(*key)
    )


def join_to_fit(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose result is partitioned by key as in ``partitioned_to_fit``.

    The lookup gets the same partition count. Otherwise, if it had just been aggregated by the key,
    Spark would shuffle ``rows`` down to the lookup's partition count.
    """
    if num_partitions := _estimate_partition_count(rows):
        rows = rows.repartition(num_partitions, *key)
        lookup = lookup.repartition(num_partitions, *key)
    return rows.join(lookup, list(key), how)


def join_for_aggregate(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Like ``join_to_fit``, for a many-to-one inner join that is aggregated without a reshuffle.

    Such an aggregate holds both a partial and a final hash table, so each task gets half as many
    rows. The partition count also accounts for the lookup's size, and a shuffle hash join avoids
    sorting ``rows``.
    """
    if not fits_one_task(rows):
        num_partitions = max(
            _estimate_partition_count(rows, copies=2),
            _estimate_partition_count(lookup) or 0,
        )
        rows = rows.repartition(num_partitions, *key)
        lookup = lookup.repartition(num_partitions, *key).hint("shuffle_hash")
    return rows.join(lookup, list(key))


def join_small_to_large(
    small_df: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner-join a small DataFrame, such as one row per group, to a potentially large table.

    If ``small_df`` cannot be broadcast, Spark would sort the whole table with a fixed partition
    count. A shuffle hash join instead builds on ``small_df`` and streams the large side.
    """
    if not (_fits_broadcast(small_df) or fits_one_task(rows)):
        small_df = small_df.hint("shuffle_hash")
    return small_df.join(rows, list(key))


def repartition_for_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply ``partitioned_to_fit`` unless the lookup is small enough for a broadcast join."""
    return rows if _fits_broadcast(lookup) else partitioned_to_fit(rows, *key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the source data is small enough to fit in a single task's memory."""
    return _estimate_partition_count(rows) is None


def _fits_broadcast(lookup: DataFrame) -> bool:
    return (
        _max_source_bytes(lookup) <= _get_sql_conf(lookup).autoBroadcastJoinThreshold()
    )


def _estimate_partition_count(rows: DataFrame, copies: int = 1) -> int | None:
    in_memory_bytes = _max_source_bytes(rows) * _MEMORY_EXPANSION_FACTOR * copies
    num_partitions = ceil(
        in_memory_bytes / _get_sql_conf(rows).filesMaxPartitionBytes()
    )
    return (
        max(num_partitions, get_shuffle_partitions(rows.sparkSession))
        if num_partitions > 1
        else None
    )


def _max_source_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table. Spark's own estimate multiplies across joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    tables = (source for source in sources if source.nodeName() == "LogicalRelation")
    sizes = (int(table.stats().sizeInBytes()) for table in tables)
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM ``SQLConf``, which exposes size settings parsed as bytes."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
