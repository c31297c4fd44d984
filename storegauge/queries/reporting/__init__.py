"""Queries for the management report, its sheets, and data quality checks on its source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storegauge.functions.frames import union_by_name
from storegauge.operators.estimates import ESTIMATE_KEY
from storegauge.plans import report_pack
from storegauge.plans.analytics import COMPOSITE_STEPS, SCORECARD_STEPS
from storegauge.queries.context import build_models
from storegauge.queries.market import GENRE_SCORECARD_STEPS
from storegauge.sources.inputs import INPUT_SCHEMAS, read_input
from storegauge.storage.scratch import new_scratch_path

# Unique keys that the models assume for each input table.
ASSUMED_KEYS = {
    "app_estimates": ESTIMATE_KEY,
    "app_catalog": ["unified_app_id"],
    "company_games": ["product_code", "market"],
    "launch_revenue": ["product_code", "market", "ob_date"],
}
# Non-key columns for which the models fall back on a default when the value is missing.
EXPECTED_VALUES = {
    "app_estimates": ["downloads", "revenue_cents"],
    "app_catalog": ["app_name"],
    "company_games": ["product_name", "genre"],
}
GRADE_COLUMNS = {
    "benchmark_accuracy": "accuracy_tier",
    "rpd_benchmark": "accuracy_tier",
    "composite_benchmark": "accuracy_tier",
    "download_triangulation": "confidence",
    "genre_scorecard": "opportunity",
    "game_scorecard": "opportunity",
}


def write_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight-sheet report and return a summary of each sheet's contents."""
    models = build_models(
        spark, data_dir, *SCORECARD_STEPS, *report_pack.REPORTED_MODELS
    )
    return report_pack.write_report_pack(models, new_scratch_path(spark, "reports"))


def report_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded executive summary, with one row per game and market."""
    shared_steps = ("monthly_estimates", "app_category", "calendar_revenue")
    return build_models(
        spark, data_dir, *shared_steps, "genre_growth", "market_share"
    ).executive_summary


def report_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mapping coverage, missing share denominators, data freshness and model sizes."""
    return build_models(spark, data_dir, *SCORECARD_STEPS).data_quality


def report_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the game scorecard sheet for the last six months."""
    return _build_sheet(spark, data_dir, "games", *SCORECARD_STEPS)


def report_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sheet of monthly market shares per game."""
    return _build_sheet(spark, data_dir, "market_share", "calendar_revenue")


def report_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category scorecard sheet for the last year in the home countries."""
    return _build_sheet(spark, data_dir, "genres", *GENRE_SCORECARD_STEPS)


def report_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the concentration sheet for the last six months in the home countries."""
    return _build_sheet(spark, data_dir, "concentration")


def report_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the launch forecast sheet."""
    return _build_sheet(spark, data_dir, "forecast", *COMPOSITE_STEPS)


def report_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the portfolio totals sheet."""
    return _build_sheet(spark, data_dir, "portfolio", "calendar_revenue")


def _build_sheet(
    spark: SparkSession, data_dir: str, name: str, *shared_steps: str
) -> DataFrame:
    """Build a sheet sorted and rounded as in the report.

    The model's column names are preserved, and decimal columns are cast to double.
    """
    sheet = report_pack.SHEETS[name]
    sheet_df = sheet.shown(
        sheet.rows(build_models(spark, data_dir, *shared_steps, sheet.model))
    )
    decimal_columns = [
        column for column, dtype in sheet_df.dtypes if dtype.startswith("decimal")
    ]
    return sheet_df.withColumns(
        {column: F.col(column).cast("double") for column in decimal_columns}
    )
