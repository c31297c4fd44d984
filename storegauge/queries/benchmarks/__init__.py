"""Queries that benchmark and calibrate vendor estimates against actual revenue."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.operators import accuracy, calibration
from storegauge.operators.actuals import GAME_SETTINGS
from storegauge.plans.analytics import COMPOSITE_STEPS
from storegauge.queries.context import HOLDOUT_FROM, build_models


def calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross and app-store revenue per game and calendar month."""
    return build_models(spark, data_dir).calendar_revenue.drop(*GAME_SETTINGS)


def benchmark_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade vendor estimates against the publisher's store revenue per game and month."""
    return build_models(spark, data_dir).benchmark_accuracy


def iap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the configured store-revenue rates with the rates implied by the data."""
    return build_models(spark, data_dir).iap_sensitivity


def refit_rates_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit rates iteratively, excluding likely mismapped games until no more are excluded."""
    return build_models(spark, data_dir).refitted_rates


def calibration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a median factor per genre and market that scales estimates toward actual revenue."""
    return build_models(spark, data_dir, "benchmark_accuracy").calibration_median


def calibration_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency-weighted, outlier-trimmed factors per chart-rank bucket, with a 95% range."""
    models = build_models(spark, data_dir, "benchmark_accuracy", "own_grossing_rank")
    return models.calibration_weighted


def calibration_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each factor toward its market factor, with a 95% interval bootstrapped by game."""
    return build_models(spark, data_dir, "benchmark_accuracy").calibration_uncertainty


def calibration_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether calibration improves accuracy on held-out months."""
    benchmark_df = build_models(
        spark, data_dir, "benchmark_accuracy"
    ).benchmark_accuracy
    return calibration.evaluate_calibration_holdout(benchmark_df, HOLDOUT_FROM)


def rpd_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade download-based revenue estimates for own games and blend them with vendor estimates."""
    return build_models(spark, data_dir, "own_estimates").rpd_benchmark


def download_triangulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-check each app's revenue estimate against a download-based estimate."""
    models = build_models(
        spark, data_dir, "own_estimates", "benchmark_accuracy", "subgenre_rpd"
    )
    return models.download_triangulation


def rank_implied_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ranked game's revenue as the median actual revenue of its rank tier."""
    models = build_models(spark, data_dir, "benchmark_accuracy", "own_grossing_rank")
    return models.rank_implied_revenue


def composite_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend calibrated, download-based and rank-based signals into one estimate with bounds."""
    return build_models(spark, data_dir, *COMPOSITE_STEPS).composite_benchmark


def learn_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit signal weights to actuals and compare them with the fixed weights on held-out games."""
    models = build_models(spark, data_dir, *COMPOSITE_STEPS, "composite_benchmark")
    return models.learned_signal_weights


def method_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of vendor, download-based and composite estimates per market."""
    models = build_models(
        spark, data_dir, *COMPOSITE_STEPS, "rpd_benchmark", "composite_benchmark"
    )
    rpd_select_exprs = ("market", "rpd_variance_pct AS variance_pct", "accuracy_tier")
    return accuracy.summarize_method_accuracy(
        {
            "vendor": models.benchmark_accuracy,
            "downloads": models.rpd_benchmark.selectExpr(*rpd_select_exprs),
            "composite": models.composite_benchmark,
        }
    )


def competitor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale competitors' monthly estimates by the calibration factors fitted on own games."""
    return build_models(
        spark, data_dir, "benchmark_accuracy", "calibration_median"
    ).competitor_revenue


def launch_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each own game's first four months with competitor launches by category and market."""
    return build_models(
        spark, data_dir, "own_launches", "rival_launches"
    ).launch_benchmark
