"""Identify the games and months that distort the benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, join_null_safe
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.actuals import GAME_KEY, GAME_MONTH

BAD_MAPPING_ERROR_PCT = 60


def game_drilldown(benchmark: DataFrame, listings: DataFrame) -> DataFrame:
    """Enrich each benchmarked month with the mapped app's name and product-level accuracy stats."""
    app_names = listings.groupBy("unified_app_id").agg(
        F.min("app_name").alias("app_name")
    )
    product_stats = benchmark.groupBy("product_name").agg(
        F.count("*").alias("months"),
        _count_months_in_tier("Unreliable").alias("unreliable_months"),
        F.min("variance_pct").alias("min_variance_pct"),
        F.max("variance_pct").alias("max_variance_pct"),
    )
    game_months = join_hot_keys(
        benchmark, app_names, ["unified_app_id"], "left"
    ).select(
        *GAME_MONTH,
        "product_name",
        "unified_app_id",
        "app_name",
        "estimate_usd",
        "actual_usd",
        "variance_pct",
        "accuracy_tier",
    )
    return join_null_safe(game_months, product_stats, ["product_name"])


def high_variance_games(
    benchmark: DataFrame, threshold_pct: float = BAD_MAPPING_ERROR_PCT
) -> DataFrame:
    """Return games whose median absolute percentage error exceeds ``threshold_pct``.

    Games with no accurate months are flagged as ``likely_bad_mapping``.
    """
    group_cols = ["product_name", "market", "genre", "unified_app_id"]
    month_counts = benchmark.groupBy(*group_cols).agg(
        F.count("*").alias("months"),
        _count_months_in_tier("Accurate").alias("accurate_months"),
        _count_months_in_tier("Unreliable").alias("unreliable_months"),
    )
    medians = exact_quantiles(
        benchmark.withColumn("error_pct", F.abs("variance_pct")),
        group_cols,
        {
            "median_variance_pct": Quantile("variance_pct"),
            "median_abs_variance_pct": Quantile("error_pct"),
        },
    )
    high_error_games = medians.filter(
        F.col("median_abs_variance_pct") > threshold_pct
    ).drop("sample_size")
    return join_null_safe(month_counts, high_error_games, group_cols).withColumn(
        "likely_bad_mapping", F.col("accurate_months") == 0
    )


def revenue_collapse_cutoffs(
    benchmark: DataFrame, games: DataFrame, collapse_ratio: float = 0.2
) -> DataFrame:
    """Find each benchmarked game's first month of revenue collapse and derive its cutoff.

    A collapse is revenue below ``collapse_ratio`` times the game's median. The vendor keeps
    estimating games after they are sunset, so a missing cutoff is set to the month before the
    collapse. Each game has at most one row per month, so the window partitions stay small.
    """
    median_revenue = F.median("actual_usd").over(Window.partitionBy(*GAME_KEY))
    is_collapsed = F.col("actual_usd") < F.col("median_actual_usd") * collapse_ratio
    return (
        benchmark.withColumn("median_actual_usd", median_revenue)
        .groupBy(*GAME_KEY, "median_actual_usd")
        .agg(F.min(F.when(is_collapsed, F.col("month"))).alias("collapse_month"))
        .join(
            games.selectExpr(*GAME_KEY, "benchmark_valid_to AS stored_cutoff"), GAME_KEY
        )
        .selectExpr(
            *GAME_KEY,
            "median_actual_usd",
            "collapse_month",
            "coalesce(stored_cutoff, add_months(collapse_month, -1)) AS benchmark_valid_to",
            "stored_cutoff IS NULL AND collapse_month IS NOT NULL AS is_new_cutoff",
        )
    )


def _count_months_in_tier(tier: str) -> Column:
    return F.count_if(F.col("accuracy_tier") == tier)
