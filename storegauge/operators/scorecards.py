"""Opportunity grades for categories and for the publisher's games.

A null condition is treated as false, so missing data never causes a ``HIGH`` or ``LOW`` grade.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import (
    exceeds_with_tolerance,
    cents_to_dollars,
    month_index,
    relative_change,
    trend_baseline,
)
from storegauge.functions.ranking import top_rows
from storegauge.operators.actuals import GAME_KEY, GAME_MONTH
from storegauge.operators.concentration import CONCENTRATED_ABOVE_HHI, with_tam_growth
from storegauge.operators.estimates import CATEGORY_MONTH
from storegauge.operators.listings import LISTING_KEY
from storegauge.operators.retention import SEGMENT_KEY, compute_segment_metrics
from storegauge.operators.rules import MarketRules

DOMINATED_ABOVE_HHI = 0.5
SHRINKING_BELOW_GROWTH = -0.05

_METRIC_COLUMNS = ["ltv_30", "ltv_90", "d1_retention", "d30_retention"]
_CATEGORY_MARKET = ["category", "country"]


def category_app_signals(
    monthly_estimates: DataFrame,
    listings: DataFrame,
    ratings: DataFrame,
    ads: DataFrame,
) -> DataFrame:
    """Compute top-ten revenue, mean rating and advertiser count per segment and month.

    Ratings and ads are aggregated to one row per app, country and month to avoid join fan-out.
    """
    group_key = [*SEGMENT_KEY, "month"]
    app_month_key = ["app_id", "country", "month"]
    apps = monthly_estimates.join(
        listings.selectExpr(*LISTING_KEY, "category_id AS category").dropna(),
        LISTING_KEY,
    )
    top_ten_revenue = (
        top_rows(apps, group_key, [F.desc("revenue_cents")], 10, "place")
        .groupBy(*group_key)
        .agg(cents_to_dollars(F.sum("revenue_cents")).alias("top10_revenue_usd"))
    )
    key_exprs = ("app_id", "country", "period_date AS month")
    ratings_and_ads = (
        ratings.selectExpr(*key_exprs, "rating_avg", "response_id")
        .unionByName(
            ads.selectExpr(*key_exprs, "true AS advertises"), allowMissingColumns=True
        )
        .groupBy(*app_month_key)
        .agg(
            F.max_by("rating_avg", "response_id").alias("rating"),
            F.max("advertises").alias("advertises"),
        )
    )
    segment_signals = (
        apps.join(ratings_and_ads, app_month_key)
        .groupBy(*group_key)
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.count("advertises").alias("num_advertisers"),
        )
    )
    return top_ten_revenue.join(segment_signals, group_key, "left").fillna(
        {"num_advertisers": 0}
    )


def genre_scorecard_month(
    market_totals: DataFrame,
    app_signals: DataFrame,
    ltv: DataFrame,
    curve: DataFrame,
    report_month: date,
) -> DataFrame:
    """Grade each category in ``report_month`` by its share of the store and its revenue per user.

    The vendor's totals have no per-app figures, so the squared share is used as a proxy for HHI.
    """
    totals = market_totals.filter("granularity = 'monthly'").filter(
        F.col("period_date") == report_month
    )
    store_totals = (
        totals.filter("kind = 'store'")
        .groupBy("country", "os")
        .agg(cents_to_dollars(F.sum("revenue_cents")).alias("tam_usd"))
    )
    genres = (
        totals.filter("kind = 'genre'")
        .withColumns(
            {
                "category": F.col("category_id"),
                "genre_tam_usd": cents_to_dollars("revenue_cents"),
            }
        )
        .join(store_totals, ["country", "os"])
        .join(compute_segment_metrics(ltv, curve, "arpdau"), SEGMENT_KEY, "left")
    )
    share = F.try_divide("genre_tam_usd", "tam_usd")
    hhi = share * share
    grade = _grade_opportunity(
        high=(share > 0.10)
        & (hhi < CONCENTRATED_ABOVE_HHI)
        & _is_above_median(genres, "arpdau"),
        low=(share < 0.02) | (hhi > DOMINATED_ABOVE_HHI),
    )
    return genres.join(
        app_signals.filter(F.col("month") == report_month), SEGMENT_KEY, "left"
    ).select(
        *SEGMENT_KEY,
        F.col("period_date").alias("report_month"),
        "tam_usd",
        "genre_tam_usd",
        share.alias("revenue_share"),
        hhi.alias("hhi_score"),
        "top10_revenue_usd",
        "avg_rating",
        "num_advertisers",
        "arpdau",
        *_METRIC_COLUMNS,
        grade,
    )


def genre_scorecard(
    concentration: DataFrame,
    monthly_estimates: DataFrame,
    ltv: DataFrame,
    curve: DataFrame,
) -> DataFrame:
    """Grade every category, country and month by growth, concentration and lifetime value."""
    store_totals = (
        monthly_estimates.filter("revenue_cents > 0")
        .groupBy("country", "month")
        .agg(cents_to_dollars(F.sum("revenue_cents")).alias("tam_usd"))
    )
    category_metrics = (
        compute_segment_metrics(ltv, curve, "median_rpd")
        .groupBy(*_CATEGORY_MARKET)
        .agg(*(F.avg(name).alias(name) for name in ["median_rpd", *_METRIC_COLUMNS]))
    )
    genres = with_tam_growth(concentration).join(
        category_metrics, _CATEGORY_MARKET, "left"
    )
    growth = F.col("tam_growth_3m")
    hhi = F.col("hhi_top10")
    grade = _grade_opportunity(
        high=(growth > 0.10)
        & (hhi < CONCENTRATED_ABOVE_HHI)
        & _is_above_median(genres, "ltv_90"),
        low=(growth < SHRINKING_BELOW_GROWTH) | (hhi > DOMINATED_ABOVE_HHI),
    )
    return genres.join(store_totals, ["country", "month"], "left").select(
        *CATEGORY_MONTH,
        "tam_usd",
        "genre_tam_usd",
        F.try_divide("genre_tam_usd", "tam_usd").alias("revenue_share"),
        "tam_growth_3m",
        "hhi_top10",
        "concentration_tier",
        "median_rpd",
        *_METRIC_COLUMNS,
        grade,
    )


def game_grades(shares: DataFrame, genres: DataFrame, rules: MarketRules) -> DataFrame:
    """Grade each game-month by its share trend and its category in the context ``country``.

    ``genres`` is the category scorecard, or any concentration data with ``tam_growth_3m``. Growth
    is averaged over all months, so it describes the market overall rather than the row's month.
    """
    concentration = genres.select(*CATEGORY_MONTH, "hhi_top10", "concentration_tier")
    avg_growth = genres.groupBy(*_CATEGORY_MARKET).agg(
        F.avg("tam_growth_3m").alias("tam_growth_3m")
    )
    trend = F.col("trend_3m_pp")
    growth = F.col("tam_growth_3m")
    hhi = F.col("hhi_top10")
    grade = _grade_opportunity(
        high=(trend > 0) & (growth > 0) & (hhi < CONCENTRATED_ABOVE_HHI),
        low=(trend < -2)
        | (growth < SHRINKING_BELOW_GROWTH)
        | (hhi > DOMINATED_ABOVE_HHI),
    )
    return (
        shares.join(rules.context_countries, "market", "left")
        .join(avg_growth, _CATEGORY_MARKET, "left")
        .join(concentration, CATEGORY_MONTH, "left")
        .select("*", grade)
    )


def game_scorecard(
    grades: DataFrame, launches: DataFrame, ltv: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Enrich each graded month with the game's age, revenue trend, forecast and lifetime value."""
    first_launches = launches.groupBy(*GAME_KEY).agg(
        F.min("ob_date").alias("first_launch")
    )
    category_ltv = ltv.groupBy(*_CATEGORY_MARKET).agg(
        F.avg("ltv_usd").alias("ltv_90_usd")
    )
    forecast_renames = {
        f"revenue_{scenario}_usd": f"forecast_{scenario}_usd"
        for scenario in ("mid", "low", "high")
    }
    renamed_forecast = forecast.withColumnsRenamed(
        forecast_renames | {"period": "months_since_launch"}
    )
    return (
        grades.join(first_launches, GAME_KEY, "left")
        .withColumns(
            {
                "months_since_launch": month_index("month")
                - month_index("first_launch"),
                "revenue_trend_3m": relative_change(
                    "gross_usd", trend_baseline("gross_usd", GAME_KEY)
                ),
            }
        )
        .join(category_ltv, _CATEGORY_MARKET, "left")
        .join(renamed_forecast, ["genre", "market", "months_since_launch"], "left")
        .select(
            *GAME_MONTH,
            "product_name",
            "genre",
            "gross_usd",
            "iap_usd",
            "category_usd",
            "share_pct",
            "portfolio_rank",
            "trend_3m_pp",
            "hhi_top10",
            "concentration_tier",
            "tam_growth_3m",
            "ltv_90_usd",
            "months_since_launch",
            *forecast_renames.values(),
            "revenue_trend_3m",
            "opportunity",
        )
    )


def launch_scoring(
    forecast: DataFrame, recent_genres: DataFrame, rules: MarketRules
) -> DataFrame:
    """Score each genre and market for launch by its first-year forecast and category grades.

    ``recent_genres`` holds the category scorecard's latest months. ``outlook`` ranges from -1
    (always LOW) to 1 (always HIGH), and is null where the category or the market is unknown.
    """
    first_year = (
        forecast.filter("period < 12")
        .groupBy("genre", "market")
        .agg(
            F.count("*").alias("forecast_months"),
            F.sum("revenue_mid_usd").alias("first_year_usd"),
            F.sum("revenue_low_usd").alias("first_year_low_usd"),
        )
    )
    grade_score = "CASE opportunity WHEN 'HIGH' THEN 1 WHEN 'LOW' THEN -1 ELSE 0 END"
    outlooks = recent_genres.groupBy(*_CATEGORY_MARKET).agg(
        F.expr(f"avg({grade_score}) AS outlook")
    )
    return (
        rules.with_category(first_year)
        .join(rules.context_countries, "market", "left")
        .join(outlooks, _CATEGORY_MARKET, "left")
        .select(*first_year.columns, *_CATEGORY_MARKET, "outlook")
    )


def _grade_opportunity(high: Column, low: Column) -> Column:
    return (
        F.when(high, "HIGH").when(low, "LOW").otherwise("MEDIUM").alias("opportunity")
    )


def _is_above_median(genres: DataFrame, name: str) -> Column:
    """Check whether column ``name`` exceeds its median.

    Spark's built-in median is sufficient here, as there is at most one distinct value per segment.
    """
    return exceeds_with_tolerance(name, genres.agg(F.median(name)).scalar())
