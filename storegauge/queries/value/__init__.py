"""Queries for retention, lifetime value and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.operators import forecasts
from storegauge.plans import analytics
from storegauge.plans.models import Models
from storegauge.plans.workspace import Workspace
from storegauge.queries.context import HOLDOUT_FROM, SCORE_MONTH, TODAY, build_models
from storegauge.sources.inputs import read_input


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user retention at 0, 1 and 3 months per category, country, store and install month."""
    return build_models(spark, data_dir).cohort_retention


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the cohorts into one retention curve per category, country and store."""
    return build_models(spark, data_dir).retention_curve


def ltv_from_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative value per user from revenue per active user and the retention curve."""
    return build_models(spark, data_dir).ltv_from_active_users


def ltv_from_rpd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative value per download from revenue per download and the retention curve."""
    return build_models(spark, data_dir).ltv_from_rpd


def project_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project retention and value per download over 36 months with a per-segment churn model."""
    return build_models(spark, data_dir).projected_lifetime_value


def launch_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly launch survival probability and revenue adjusted for survivorship bias."""
    return Models(
        Workspace.temporary(spark, data_dir), TODAY.replace(day=1)
    ).launch_survival


def forecast_mean_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a new launch's 12-month gross revenue forecast per country."""
    forecast = analytics.run_mean_forecast(Workspace.temporary(spark, data_dir))
    return forecast.drop("genre", "os", "forecast_month")


def forecast_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a new launch's first 25 months of store revenue per genre and market, with bands."""
    return build_models(spark, data_dir, *analytics.COMPOSITE_STEPS).forecast_calibrated


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the median launch curve's forecast error on a holdout set of later launches."""
    launches = read_input(spark, data_dir, "launch_revenue")
    games = read_input(spark, data_dir, "company_games")
    return forecasts.backtest_forecast(launches, games, HOLDOUT_FROM)


def launch_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a revenue decay curve to each app's first three years."""
    return build_models(spark, data_dir).launch_decay_fit


def rank_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model revenue as a function of top-grossing rank per country and store."""
    return build_models(spark, data_dir).rank_revenue_curve


def predict_revenue_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each earning app's three-month risk of revenue collapse, with the actual outcome."""
    return Models(Workspace.temporary(spark, data_dir), SCORE_MONTH).decline_risk


def forecast_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast category revenue per country a year ahead, separating trend from seasonality."""
    return build_models(spark, data_dir).forecast_market_size
