"""Detect change points in revenue histories to distinguish sustained drops from temporary dips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import computed_once, repartition_full_width
from storegauge.functions.measures import monthly_window
from storegauge.operators.actuals import GAME_KEY

# Costs within this tolerance are treated as equal to absorb floating-point error.
_TOLERANCE = 1e-9


def revenue_level_shifts(
    actuals: DataFrame,
    penalty: float = 2,
    min_points: int = 3,
    collapse_ratio: float = 0.2,
) -> DataFrame:
    """Return one row per game and stable gross revenue segment, with its median as ``level_usd``.

    ``is_collapse`` flags a level below ``collapse_ratio`` times the previous level. See
    ``find_stable_segments`` for ``penalty`` and ``min_points``.
    """
    sorted_sql = "sort_array(segment.value)"
    median_sql = f"({sorted_sql}[(size(segment) - 1) div 2] + {sorted_sql}[size(segment) div 2]) / 2"
    ratio = F.col("level_usd") / F.lag("level_usd").over(monthly_window(GAME_KEY))
    return (
        find_stable_segments(actuals, GAME_KEY, "gross_usd", penalty, min_points)
        .withColumns(
            {"month": F.array_min("segment.month"), "level_usd": F.expr(median_sql)}
        )
        .select(
            *GAME_KEY,
            "segment_no",
            F.col("month").alias("start_month"),
            F.array_max("segment.month").alias("end_month"),
            F.size("segment").cast("long").alias("points"),
            "level_usd",
            ratio.alias("level_ratio"),
            F.coalesce(ratio < collapse_ratio, F.lit(False)).alias("is_collapse"),
        )
    )


def find_stable_segments(
    df: DataFrame,
    series_key: Sequence[str],
    value_col: str,
    penalty: float,
    min_points: int,
) -> DataFrame:
    """Split each monthly series of positive values into consecutive segments of minimum total cost.

    A segment has at least ``min_points`` rows and costs ``penalty`` plus the sum of squared
    deviations of its log values from their mean. Ties are broken by fewest segments, then by
    earliest boundaries. Returns each ``segment`` as an array of ``month`` and ``value`` structs,
    with a 1-based ``segment_no``. A series has at most one row per month, so it is small enough to
    collect into an array.
    """
    window = monthly_window(series_key)
    log_ratio = F.ln(F.col("value") / F.first("value").over(window))
    histories = (
        repartition_full_width(
            df.select(*series_key, "month", F.col(value_col).alias("value")),
            *series_key,
        )
        .withColumn("level", log_ratio)
        .withColumn("total", F.sum("level").over(window))
        .withColumn("square", F.sum(F.col("level") ** 2).over(window))
        .groupBy(*series_key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month, value, total, square))) AS points"
            )
        )
        .filter(F.size("points") >= min_points)
    )
    bounds_sql = """aggregate(sequence(1, best[0].segments), array(0),
        (found, step) -> array_append(found, best[element_at(found, -1)].stop))"""
    segments_sql = """transform(sequence(1, size(bounds) - 1),
        n -> slice(points, bounds[n - 1] + 1, bounds[n] - bounds[n - 1]))"""
    prefix_sums, prefix_squares = (
        F.array_prepend(f"points.{name}", 0.0) for name in ("total", "square")
    )
    return (
        computed_once(histories, totals=prefix_sums, squares=prefix_squares)
        .transform(
            computed_once,
            best=F.expr(_build_optimal_partitioning_sql(penalty, min_points)),
        )
        .transform(computed_once, bounds=F.expr(bounds_sql))
        .selectExpr(*series_key, f"posexplode({segments_sql}) AS (offset, segment)")
        .selectExpr(*series_key, "offset + 1 AS segment_no", "segment")
    )


def _build_optimal_partitioning_sql(penalty: float, min_points: int) -> str:
    """Build SQL for optimal partitioning (Jackson et al., 2005), iterating backwards over a series.

    For each start index, the expression gives the best segmentation of the remaining points: the
    number of ``segments``, the ``stop`` index of the first segment, and the total ``cost``.
    """
    stop_sql = "start + k + 1"
    squared_error_sql = f"""squares[{stop_sql}] - squares[start]
        - pow(totals[{stop_sql}] - totals[start], 2) / (k + 1)"""
    candidates_sql = f"""transform(later, (rest, k) -> named_struct(
        'segments', rest.segments + 1,
        'stop', {stop_sql},
        'cost', if(k + 1 < {min_points}, double('inf'), rest.cost + {penalty}d + {squared_error_sql})))"""
    select_best_sql = f"""options -> transform(array(array_min(options.cost) + {_TOLERANCE}d),
        cheap -> array_min(filter(options, split -> split.cost <= cheap)))[0]"""
    return f"""aggregate(
        sequence(size(points) - 1, 0),
        array(named_struct('segments', 0, 'stop', size(points), 'cost', 0d)),
        (later, start) -> concat(transform(array({candidates_sql}), {select_best_sql}), later))"""
