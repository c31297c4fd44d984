"""Calibrate competitor revenue and benchmark the publisher's launches against competitors."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.functions.measures import month_index, percent_of
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.functions.ranking import with_weight_above
from storegauge.operators.actuals import GAME_KEY
from storegauge.operators.listings import APP_MARKET_MONTH
from storegauge.operators.rules import MarketRules

LAUNCH_PHASE_MONTHS = 4
FIRST_ESTIMATED_MONTH = date(2022, 1, 1)

_CATEGORY_MARKET = ["category", "market"]


def competitor_estimates(
    market_estimates: DataFrame, games: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return non-null estimates and ``category`` for apps not mapped to the publisher's games."""
    return (
        market_estimates.dropna(subset="estimate_usd")
        .join(games.select("unified_app_id").distinct(), "unified_app_id", "left_anti")
        .join(
            catalog.selectExpr("unified_app_id", "genre AS category"),
            "unified_app_id",
            "left",
        )
    )


def competitor_revenue(
    competitors: DataFrame, median_factors: DataFrame, rules: MarketRules
) -> DataFrame:
    """Scale competitor estimates by the calibration factors fitted on the publisher's games.

    A category's factor is the mean of its genres' factors in that market, weighted by sample size.
    Missing factors default to 1.
    """
    weighted_mean_sql = (
        "sum(calibration_factor * sample_size) / sum(sample_size) AS calibration_factor"
    )
    factors = (
        rules.with_category(median_factors)
        .groupBy(*_CATEGORY_MARKET)
        .agg(F.expr(weighted_mean_sql), F.sum("sample_size").alias("sample_size"))
    )
    return (
        join_hot_keys(competitors, factors, _CATEGORY_MARKET, "left")
        .fillna({"calibration_factor": 1.0, "sample_size": 0})
        .selectExpr(
            *APP_MARKET_MONTH,
            "category",
            "estimate_usd",
            "calibration_factor",
            "sample_size",
            "estimate_usd * calibration_factor AS calibrated_usd",
        )
    )


def rival_launches(
    competitors: DataFrame, listings: DataFrame, rules: MarketRules, last_month: date
) -> DataFrame:
    """Compute uncalibrated launch revenue from each competitor's first release in each market."""
    launch_key = ["unified_app_id", "market"]
    releases = listings.join(rules.countries, "country").withColumnRenamed(
        "release_date", "start"
    )
    revenue = competitors.withColumnRenamed("estimate_usd", "usd")
    return _compute_launch_revenue(revenue, releases, launch_key, last_month)


def own_launches(
    actuals: DataFrame, launches: DataFrame, rules: MarketRules, last_month: date
) -> DataFrame:
    """Compute actual store revenue for the first launch of each of the publisher's games."""
    revenue = rules.with_category(actuals).withColumnRenamed("actual_usd", "usd")
    return _compute_launch_revenue(
        revenue, launches.withColumnRenamed("ob_date", "start"), GAME_KEY, last_month
    )


def launch_benchmark(own_revenue: DataFrame, rival_revenue: DataFrame) -> DataFrame:
    """Compare each of the publisher's launches with competitors in the same category and market.

    Returns the competitor median and the percentage of competitors with lower launch revenue. A
    cumulative count over sorted revenues avoids joining each launch to every competitor.
    """
    medians = exact_quantiles(
        rival_revenue, _CATEGORY_MARKET, {"rival_median_usd": Quantile("launch_usd")}
    )
    # Negate revenue so that with_weight_above counts the competitors with lower revenue.
    value_counts = (
        rival_revenue.selectExpr(
            *_CATEGORY_MARKET, "-launch_usd AS negated", "1 AS weight"
        )
        .union(own_revenue.selectExpr(*_CATEGORY_MARKET, "-launch_usd", "0"))
        .groupBy(*_CATEGORY_MARKET, "negated")
        .agg(F.sum("weight").alias("weight"))
    )
    counts_below = with_weight_above(
        value_counts, _CATEGORY_MARKET, "negated"
    ).selectExpr(*_CATEGORY_MARKET, "-negated AS launch_usd", "above AS beaten")
    return (
        own_revenue.transform(
            join_hot_keys, counts_below, [*_CATEGORY_MARKET, "launch_usd"], "left"
        )
        .transform(join_hot_keys, medians, _CATEGORY_MARKET, "left")
        .select(
            *GAME_KEY,
            "category",
            "launch_month",
            "launch_usd",
            F.zeroifnull("sample_size").alias("rivals"),
            "rival_median_usd",
            percent_of("beaten", "sample_size").alias("beaten_pct"),
        )
    )


def _compute_launch_revenue(
    revenue: DataFrame, start_dates: DataFrame, launch_key: list[str], last_month: date
) -> DataFrame:
    """Compute ``launch_usd`` for launches whose entire launch phase is covered by estimates."""
    first_months = start_dates.groupBy(*launch_key).agg(
        F.expr("trunc(min(start), 'month') AS launch_month")
    )
    latest_start = F.add_months(F.lit(last_month), 1 - LAUNCH_PHASE_MONTHS)
    eligible_launches = first_months.filter(
        F.col("launch_month").between(FIRST_ESTIMATED_MONTH, latest_start)
    )
    # Sum in sorted order so the floating-point total is identical in every plan that compares it.
    sorted_sum_sql = (
        "aggregate(sort_array(collect_list(usd)), 0d, (so_far, usd) -> so_far + usd)"
    )
    age_months = month_index("month") - month_index("launch_month")
    return (
        revenue.join(eligible_launches, launch_key)
        .filter(age_months.between(0, LAUNCH_PHASE_MONTHS - 1))
        .groupBy(*launch_key, "category", "launch_month")
        .agg(F.expr(sorted_sum_sql).alias("launch_usd"))
    )
