"""Market-wide power-law fits of revenue against app age and chart rank.

Both are log-log least-squares regressions computed from mergeable partial aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import cents_to_dollars, month_index
from storegauge.operators.listings import LISTING_KEY, get_grossing_ranks

LAUNCH_WINDOW_MONTHS = 36


def launch_decay_fit(
    monthly: DataFrame, listings: DataFrame, min_distinct_ages: int = 6
) -> DataFrame:
    """Fit each listing's revenue decay over its first three years and forecast the next month."""
    observations = (
        monthly.filter("revenue_cents > 0")
        .join(listings.select(*LISTING_KEY, "release_date").dropna(), LISTING_KEY)
        .withColumn("age", month_index("month") - month_index("release_date"))
        .filter(F.col("age").between(1, LAUNCH_WINDOW_MONTHS))
    )
    log_usd = F.ln(cents_to_dollars("revenue_cents"))
    log_age = F.ln("age")
    return (
        observations.groupBy(*LISTING_KEY)
        .agg(
            F.count("*").alias("points"),
            # Count distinct ages with a bitmask to avoid an extra shuffle.
            F.expr("bit_count(bit_or(shiftleft(1L, age))) AS ages"),
            F.max("age").alias("last_age"),
            F.regr_slope(log_usd, log_age).alias("decay_exponent"),
            F.exp(F.regr_intercept(log_usd, log_age)).alias("first_month_usd"),
        )
        .filter(F.col("ages") >= min_distinct_ages)
        .withColumn(
            "next_month_usd",
            F.expr("first_month_usd * pow(last_age + 1, decay_exponent)"),
        )
        .drop("ages", "last_age")
    )


def rank_revenue_curve(monthly: DataFrame, charts: DataFrame) -> DataFrame:
    """Fit monthly revenue against each app's best grossing rank, per country and store."""
    best_ranks = (
        get_grossing_ranks(charts)
        .filter("chart_rank >= 1")
        .groupBy(*LISTING_KEY, "month")
        .agg(F.min("chart_rank").alias("best_rank"))
    )
    log_usd = F.ln(cents_to_dollars("revenue_cents"))
    log_rank = F.ln("best_rank")
    has_variance_sql = (
        "min(best_rank) < max(best_rank) AND min(revenue_cents) < max(revenue_cents)"
    )
    return (
        monthly.filter("revenue_cents > 0")
        .withColumn("month", F.trunc("month", "month"))
        .join(best_ranks, [*LISTING_KEY, "month"])
        .groupBy("country", "os")
        .agg(
            F.count("*").alias("points"),
            F.regr_intercept(log_usd, log_rank).alias("intercept"),
            F.regr_slope(log_usd, log_rank).alias("slope"),
            F.regr_r2(log_usd, log_rank).alias("r_squared"),
            F.expr(has_variance_sql).alias("varies"),
        )
        .filter("varies")
        .withColumn("rank10_usd", F.expr("exp(intercept + slope * ln(10))"))
        .drop("varies")
    )
