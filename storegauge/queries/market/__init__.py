"""Queries for market structure, the publisher's market position and investment opportunities."""

from pyspark.sql import DataFrame, SparkSession

from storegauge.operators import listings
from storegauge.plans.analytics import COMPOSITE_STEPS, SCORECARD_STEPS
from storegauge.queries.context import build_models
from storegauge.sources.company_exports import taxonomy_changes
from storegauge.sources.inputs import read_delivery

GENRE_SCORECARD_STEPS = (
    "monthly_estimates",
    "app_category",
    "retention_curve",
    "genre_concentration",
    "ltv_from_rpd",
)


def genre_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's market concentration and leader per country and month."""
    return build_models(spark, data_dir).genre_concentration


def breakout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which a category leader's share jumped, suggesting a breakout title."""
    return build_models(spark, data_dir, "genre_concentration").breakout_alerts


def expansion_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank growing category markets as expansion candidates, fragmented markets first."""
    return build_models(spark, data_dir).expansion_markets


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten publishers by revenue per country and month."""
    return build_models(spark, data_dir).top_publishers


def advertising_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advertisers' next-month growth lift over the rest of their category."""
    return build_models(spark, data_dir).advertising_lift


def taxonomy_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor reclassifications, which shift category revenue without any change in sales."""
    return listings.count_taxonomy_shifts(
        taxonomy_changes(read_delivery(spark, data_dir))
    )


def market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category and store share for the publisher's games, with rank and trend."""
    return build_models(spark, data_dir, "calendar_revenue").market_share


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the publisher's games by genre, market and month."""
    return build_models(spark, data_dir, "calendar_revenue").portfolio_summary


def portfolio_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify games by whether they gain or lose share in a growing or shrinking market."""
    return build_models(
        spark, data_dir, "calendar_revenue", "market_share"
    ).portfolio_rebalancing


def genre_scorecard_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each category's opportunity in the report month, based on vendor totals."""
    models = build_models(spark, data_dir).store(
        "genre_scorecard_month", keep=("retention_curve", "ltv_from_active_users")
    )
    return models.genre_scorecard_month.drop("report_month")


def genre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each category, country and month by growth, concentration and lifetime value."""
    return build_models(spark, data_dir, *GENRE_SCORECARD_STEPS).genre_scorecard


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly share, market context, forecast, value and grade for the publisher's games."""
    return build_models(spark, data_dir, *SCORECARD_STEPS).game_scorecard


def launch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a new title's first-year forecast per genre and market, with its category outlook."""
    steps = (
        *COMPOSITE_STEPS,
        *GENRE_SCORECARD_STEPS,
        "genre_scorecard",
        "forecast_calibrated",
    )
    return build_models(spark, data_dir, *steps).launch_scoring


def monetization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank apps by audience and by revenue to identify under-monetized apps."""
    return build_models(spark, data_dir, "audiences").monetization_gap


def restate_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category revenue under the historical and current taxonomies, with the difference."""
    return build_models(spark, data_dir).restate_category_revenue


def category_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's monthly change by new, returning, changed and churned apps."""
    return build_models(spark, data_dir, "revenue_flows").category_growth_bridge
