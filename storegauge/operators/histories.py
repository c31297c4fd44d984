"""Find gaps and month-over-month revenue changes in each app's history.

An app has at most a few rows per country, store and month, so window partitions stay small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_to_fit
from storegauge.functions.measures import monthly_window, month_index
from storegauge.operators.estimates import CATEGORY_MONTH
from storegauge.operators.listings import LISTING_KEY

# Revenue bridge components, from an app's current (`now`) and prior (`before`) monthly revenue.
_REVENUE_FLOW_EXPRS = {
    "previous_cents": "sum(before)",
    "new_cents": "sum(if(is_new, now, 0))",
    "returning_cents": "sum(if(before = 0 AND NOT is_new, now, 0))",
    "grown_cents": "sum(if(before > 0, greatest(now - before, 0), 0))",
    "shrunk_cents": "sum(if(now > 0, greatest(before - now, 0), 0))",
    "lost_cents": "sum(if(now = 0, before, 0))",
    "current_cents": "sum(now)",
    "new_apps": "count_if(is_new)",
    "lost_apps": "count_if(now = 0)",
}


def estimate_gaps(monthly: DataFrame, own_listings: DataFrame) -> DataFrame:
    """Return one date range to backfill for each run of missing months in a listing's history.

    Revenue before and after the gap indicates how much may be missing, and ``is_own`` flags gaps
    that affect a benchmark. Months before a listing's first row or after its last are not gaps.
    """
    window = monthly_window(LISTING_KEY)
    own_flags = own_listings.select(*LISTING_KEY, F.lit(True).alias("is_own"))
    return (
        _aggregate_monthly_revenue(monthly.repartition(*LISTING_KEY), LISTING_KEY)
        .withColumn("resumes", F.lead("month").over(window))
        .select(
            *LISTING_KEY,
            F.add_months("month", 1).alias("gap_start"),
            F.date_sub("resumes", 1).alias("gap_end"),
            (month_index("resumes") - month_index("month") - 1).alias("missing_months"),
            F.col("cents").alias("before_cents"),
            F.lead("cents").over(window).alias("after_cents"),
        )
        .filter("missing_months > 0")
        .join(own_flags, LISTING_KEY, "left")
        .fillna({"is_own": False})
    )


def revenue_flows(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Break down the month-over-month change in positive revenue per category, country and month
    into new, returning, growing, shrinking and lost apps."""
    series_key = ["app_id", "country", "category"]
    window = monthly_window(series_key)
    positive_revenue = join_to_fit(
        monthly.filter("revenue_cents > 0"), categories, ["app_id"]
    )
    lag_lead_cols = {
        "last_month": F.lag("month").over(window),
        "last_cents": F.lag("cents").over(window),
        "next_month": F.lead("month").over(window),
    }
    # An app has no row for the month it churns, so generate one from its preceding row.
    transitions_sql = """stack(2,
        month, if(last_month = add_months(month, -1), last_cents, 0), cents, last_month IS NULL,
        nullif(add_months(month, 1), next_month), cents, 0L, false
    ) AS (month, before, now, is_new)"""
    return (
        _aggregate_monthly_revenue(positive_revenue, series_key)
        .withColumns(lag_lead_cols)
        .selectExpr("category", "country", transitions_sql)
        .dropna(subset="month")
        .groupBy(*CATEGORY_MONTH)
        .agg(
            *(
                F.expr(agg_sql).alias(name)
                for name, agg_sql in _REVENUE_FLOW_EXPRS.items()
            )
        )
    )


def category_growth_bridge(flows: DataFrame) -> DataFrame:
    """Drop the boundary months of the flows, where every app would appear new or lost."""
    active_flows = flows.filter("current_cents > 0")
    min_month, max_month = (
        active_flows.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    return flows.filter((F.col("month") > min_month) & (F.col("month") <= max_month))


def _aggregate_monthly_revenue(monthly: DataFrame, series_key: list[str]) -> DataFrame:
    """Sum revenue as ``cents`` per series and month.

    No shuffle is needed if the input is already partitioned by ``series_key``.
    """
    grouped = monthly.groupBy(*series_key, F.trunc("month", "month").alias("month"))
    return grouped.agg(F.sum("revenue_cents").alias("cents"))
