"""Exact ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import fits_one_task, join_null_safe


def value_bucket(name: str, resolution: int) -> Column:
    """Map a value to an order-preserving, log-scale bucket id.

    Each bucket has a relative width of about 1 / ``resolution``. The buckets therefore work at any
    scale and need no pass over the data. Their number is bounded by the range of a double rather
    than by the row count.
    """
    log_magnitude = f"ln(abs(`{name}`)) + 746"  # positive even for the smallest double
    return F.expr(
        f"coalesce(ceil(signum(`{name}`) * ({log_magnitude}) * {resolution}), 0)"
    )


def top_rows(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, with a 1-based row number in the column ``name``.

    Spark applies this filter both before and after the shuffle (``WindowGroupLimit``), so each
    task shuffles at most ``count`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).filter(F.col(name) <= count)


def contenders(
    rows: DataFrame, group: Sequence[str], value: str, count: int, member: str
) -> DataFrame:
    """Prefilter candidates for ``top_rows`` by descending ``value``, for a few large groups.

    Without this, every task sorts its rows and shuffles its local top rows, so the input to each
    group's final ranking grows with the task count. Here each group is hashed into ``count``
    buckets by ``member``, and the smallest bucket maximum is used as a threshold. At least
    ``count`` rows reach it, so no row below it can be in the top ``count``. Ties are kept, and a
    group with an empty bucket is not filtered.

    Only a hash and a threshold are broadcast per group; hash collisions just retain extra rows.
    The input is scanned twice, so values must be deterministic and non-null. Input that fits in
    one task is returned unchanged.
    """
    if fits_one_task(rows):
        return rows
    bucket = F.pmod(F.xxhash64(member), F.lit(count))
    bucket_maxima = F.array(
        *(F.max(F.when(F.col("_lot") == n, F.col(value))) for n in range(count))
    )
    thresholds = (
        rows.withColumn("_lot", bucket)
        .groupBy(*group)
        .agg(
            F.sort_array(bucket_maxima)[0].alias("_floor")
        )  # an empty bucket's null sorts first
        .select(F.xxhash64(*group).alias("_group"), "_floor")
    )
    meets_threshold = F.col("_floor").isNull() | (F.col(value) >= F.col("_floor"))
    same_group = F.xxhash64(*group) == F.col("_group")
    return rows.join(F.broadcast(thresholds), same_group & meets_threshold, "left_semi")


def with_dense_rank(
    rows: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add each row's dense rank within its group by descending ``value``, which must be non-null.

    Only distinct values are ranked and then joined back, so skew from ties ends up in a join,
    which AQE can split, rather than in a window.
    """
    distinct_values = (
        rows.select(*group, value).distinct().withColumn("weight", F.lit(1))
    )
    return join_null_safe(
        rows, _compute_ranks(distinct_values, group, value, name), [*group, value]
    )


def with_rank(rows: DataFrame, group: Sequence[str], **ranked_by: str) -> DataFrame:
    """Add a rank column for each ``name=column`` pair: 1 plus the number of rows in the group with
    a greater value in that column. Null values get a null rank."""
    ranked = rows
    for name, value in ranked_by.items():
        value_counts = (
            rows.dropna(subset=value)
            .groupBy(*group, value)
            .agg(F.count("*").alias("weight"))
        )
        ranked = join_null_safe(
            ranked,
            _compute_ranks(value_counts, group, value, name),
            [*group, value],
            "left",
        )
    return ranked


def with_weight_above(
    value_weights: DataFrame, group: Sequence[str], value: str
) -> DataFrame:
    """Add ``above``, the total ``weight`` of greater values in the group.

    Expects one row per group and value. Each group is split into narrow value buckets whose
    cumulative sums are computed in parallel, then offset by the total of all higher buckets.
    """

    def sum_preceding_weight(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(order))
        return F.sum("weight").over(window) - F.col("weight")

    bucketed = value_weights.withColumn("_band", value_bucket(value, resolution=2**14))
    bucket_key = [*group, "_band"]
    offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(F.sum("weight").alias("weight"))
        .select(*bucket_key, sum_preceding_weight(group, "_band").alias("_carry"))
    )
    return (
        join_null_safe(
            bucketed.withColumn("above", sum_preceding_weight(bucket_key, value)),
            offsets,
            bucket_key,
        )
        .withColumn("above", F.col("above") + F.col("_carry"))
        .drop("_band", "_carry")
    )


def _compute_ranks(
    value_weights: DataFrame, group: Sequence[str], value: str, name: str
) -> DataFrame:
    rank = (F.col("above") + 1).cast("int").alias(name)
    return with_weight_above(value_weights, group, value).select(*group, value, rank)
