"""Queries for the current state, coverage and rollups of the vendor's estimates."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.operators import coverage
from storegauge.plans.workspace import Workspace
from storegauge.queries.context import build_models
from storegauge.sources.inputs import read_input


def estimate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the completeness of the estimates per country and month."""
    models = build_models(spark, data_dir)
    return coverage.summarize_estimate_coverage(
        models.workspace.input("app_estimates"),
        models.source("app_listings"),
        models.app_category,
    )


def estimate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps within each listing's monthly history as date ranges to refetch."""
    return build_models(spark, data_dir).estimate_gaps


def approx_tracked_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of tracked apps per country and year, with totals across both."""
    return coverage.approx_count_tracked_apps(
        read_input(spark, data_dir, "app_estimates")
    )


def app_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one category and name per store app."""
    return build_models(spark, data_dir).app_category


def market_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly estimates per unified app and publisher market."""
    return build_models(spark, data_dir).market_estimates


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per category, country and month, used as share and market size denominators."""
    return build_models(spark, data_dir).category_revenue


def best_grossing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unified app's best top-grossing rank per market and month."""
    return build_models(spark, data_dir).best_grossing_rank


def category_app_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return top-ten revenue, mean rating and advertisers by category, country, store and month."""
    return build_models(spark, data_dir, "monthly_estimates").category_app_signals


def rpd_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and running lifetime revenue per download for the publisher's mapped apps."""
    return build_models(spark, data_dir).rpd_model


def rpd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of monthly and lifetime revenue per download in one row."""
    return build_models(spark, data_dir, "rpd_model").rpd_distribution


def subgenre_rpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles of mapped apps' lifetime revenue per download, by sub-genre and country."""
    return build_models(spark, data_dir).subgenre_rpd


def approx_market_rpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ``subgenre_rpd`` quartiles over all competitors."""
    return build_models(spark, data_dir).approx_market_rpd
