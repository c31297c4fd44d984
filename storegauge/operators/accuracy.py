"""Measure the accuracy of vendor estimates against the publisher's actual store revenue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys, union_by_name
from storegauge.functions.measures import accuracy_tier, percent_error
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.functions.text import normalize_lookup_key
from storegauge.operators.actuals import GAME_KEY, GAME_MONTH
from storegauge.operators.listings import APP_MARKET_MONTH

# Thresholds the benchmark should meet before the estimates are considered reliable.
ACCURACY_TARGETS = (
    "accurate_pct > 20",
    "unreliable_pct < 40",
    "median_abs_variance_pct < 30",
)


def benchmark_accuracy(actuals: DataFrame, market_estimates: DataFrame) -> DataFrame:
    """Compare estimates to actuals and assign an accuracy tier per game and month up to its cutoff.

    Games that share an app each get its full estimate.
    """
    valid_actuals = actuals.filter(
        "benchmark_valid_to IS NULL OR month <= benchmark_valid_to"
    )
    return (
        _with_estimate(valid_actuals, market_estimates)
        .select(
            *GAME_MONTH,
            "product_name",
            "genre",
            "unified_app_id",
            "period",
            "iap_pct",
            "estimate_usd",
            "actual_usd",
            percent_error("estimate_usd", "actual_usd").alias("variance_pct"),
        )
        .withColumn("accuracy_tier", accuracy_tier("variance_pct"))
    )


def rate_observations(actuals: DataFrame, market_estimates: DataFrame) -> DataFrame:
    """Join gross revenue to its estimate and compute the ``implied_rate`` (estimate / gross).

    Cutoffs and overrides are ignored, because these rows are used to validate the configured rates.
    """
    return _with_estimate(actuals, market_estimates).select(
        *GAME_KEY,
        F.coalesce(normalize_lookup_key("genre"), F.lit("")).alias("genre_key"),
        "configured_rate",
        "gross_usd",
        "estimate_usd",
        (F.col("estimate_usd") / F.col("gross_usd")).alias("implied_rate"),
    )


def summarize_method_accuracy(errors_by_method: Mapping[str, DataFrame]) -> DataFrame:
    """Compute median bias, median absolute error and tier shares per estimation method and market.

    Each method's DataFrame must have ``market``, ``variance_pct`` and ``accuracy_tier`` columns.
    """
    group_cols = ["method", "market"]
    errors = union_by_name(
        df.select(
            F.lit(method).alias("method"), "market", "variance_pct", "accuracy_tier"
        )
        for method, df in errors_by_method.items()
    ).dropna(subset="variance_pct")
    tier_shares = errors.groupBy(*group_cols).agg(
        F.expr("count_if(accuracy_tier = 'Accurate') / count(*) * 100 AS accurate_pct"),
        F.expr(
            "count_if(accuracy_tier = 'Unreliable') / count(*) * 100 AS unreliable_pct"
        ),
    )
    medians = exact_quantiles(
        errors.withColumn("error_pct", F.abs("variance_pct")),
        group_cols,
        {
            "median_bias_pct": Quantile("variance_pct"),
            "median_error_pct": Quantile("error_pct"),
        },
    )
    return medians.join(tier_shares, group_cols)


def union_benchmark_stages(benchmarks: Mapping[str, DataFrame]) -> DataFrame:
    """Union the accuracy tiers and absolute errors of benchmark versions, tagged by ``stage``."""
    abs_error = F.abs("variance_pct").alias("error_pct")
    return union_by_name(
        df.select(F.lit(stage).alias("stage"), *GAME_KEY, "accuracy_tier", abs_error)
        for stage, df in benchmarks.items()
    )


def summarize_target_progress(
    stage_errors: DataFrame, stages: Sequence[str]
) -> DataFrame:
    """Count the ``ACCURACY_TARGETS`` met per stage of ``union_benchmark_stages``, even if empty."""
    numbered_stages = F.posexplode(F.lit(list(stages))).alias("stage_no", "stage")
    metrics = stage_errors.groupBy("stage").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(*GAME_KEY).alias("game_count"),
        F.expr("count_if(accuracy_tier = 'Accurate') * 100 / count(*) AS accurate_pct"),
        F.expr(
            "count_if(accuracy_tier = 'Unreliable') * 100 / count(*) AS unreliable_pct"
        ),
    )
    medians = exact_quantiles(
        stage_errors, ["stage"], {"median_abs_variance_pct": Quantile("error_pct")}
    )
    targets_met_sql = " + ".join(f"if({target}, 1, 0)" for target in ACCURACY_TARGETS)
    return (
        stage_errors.sparkSession.range(1)
        .select(numbered_stages)
        .join(metrics, "stage", "left")
        .join(medians, "stage", "left")
        .fillna({"row_count": 0, "game_count": 0})
        .selectExpr(
            "stage_no",
            *metrics.columns,
            "median_abs_variance_pct",
            f"{targets_met_sql} AS targets_met",
        )
    )


def _with_estimate(actuals: DataFrame, market_estimates: DataFrame) -> DataFrame:
    estimates = market_estimates.select(*APP_MARKET_MONTH, "estimate_usd")
    return join_hot_keys(
        actuals, estimates.dropna(subset="estimate_usd"), APP_MARKET_MONTH
    )
