"""Scheduled pipeline runs. Each uses a temporary store and returns its output table sizes."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.plans import accuracy_review, analytics
from storegauge.plans.workspace import Workspace
from storegauge.queries.context import REPORT_MONTH, TODAY
from storegauge.storage.scratch import new_scratch_path


def run_core_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, revenue per download, retention, lifetime value and a monthly scorecard."""
    return analytics.run_core_analytics(
        Workspace.temporary(spark, data_dir), REPORT_MONTH
    )


def run_calibrated_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run curation, mapping diagnostics and calibration; build market and opportunity tables."""
    return analytics.run_calibrated_analytics(Workspace.temporary(spark, data_dir))


def run_market_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market share, the portfolio summary and category concentration."""
    return analytics.run_market_analytics(Workspace.temporary(spark, data_dir))


def run_opportunity_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value, the category scorecard, launch forecasts and the game scorecard."""
    return analytics.run_opportunity_models(Workspace.temporary(spark, data_dir))


def run_accuracy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the benchmark against its targets after each of six correction steps."""
    workspace = Workspace.temporary(spark, data_dir)
    return accuracy_review.run_accuracy_review(
        workspace, new_scratch_path(spark, "reports")
    )
