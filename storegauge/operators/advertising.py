"""Compare the revenue growth of apps that advertise with that of their competitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_hot_keys
from storegauge.functions.measures import (
    monthly_window,
    positive_or_null,
    relative_change,
)
from storegauge.operators.listings import LISTING_KEY


def advertising_lift(
    monthly: DataFrame, categories: DataFrame, ads: DataFrame
) -> DataFrame:
    """Compare next-month revenue growth of advertisers and other apps per category and country.

    A country-month is included if it has advertising data and the following month has been loaded.
    Growth is pooled over listings with positive revenue in that month and a row in the next. Zero
    revenue counts as a loss, but a missing row does not: apps with no next-month rows are counted
    in ``unobserved_months``. The lift is a correlation, since publishers tend to advertise games
    that are already performing well.
    """
    app_month_key = ["app_id", "country", "month"]
    country_month_key = ["country", "month"]
    advertisers = ads.selectExpr(
        "app_id", "country", "trunc(period_date, 'month') AS month"
    ).distinct()
    calendar_monthly = monthly.withColumn("month", F.trunc("month", "month"))
    prior_months = calendar_monthly.selectExpr(
        "country", "add_months(month, -1) AS month"
    )
    eligible_months = (
        advertisers.select(*country_month_key)
        .distinct()
        .join(prior_months.distinct(), country_month_key)
    )
    has_next_month = F.lead("month").over(monthly_window(LISTING_KEY)) == F.add_months(
        "month", 1
    )
    is_observed = F.isnotnull("next_cents")
    is_advertiser = F.isnotnull("advertises")

    def compute_growth_pct(condition: Column) -> Column:
        next_total, current_total = (
            F.sum(F.when(condition, F.col(name))) for name in ("next_cents", "cents")
        )
        return relative_change(next_total, current_total) * 100

    return (
        calendar_monthly.groupBy(*LISTING_KEY, "month")
        .agg(F.zeroifnull(F.sum(positive_or_null("revenue_cents"))).alias("cents"))
        .withColumn(
            "next_cents",
            F.when(has_next_month, F.lead("cents").over(monthly_window(LISTING_KEY))),
        )
        .filter("cents > 0")
        .transform(join_hot_keys, eligible_months, country_month_key)
        .groupBy(*app_month_key)
        .agg(
            F.sum(F.when(is_observed, F.col("cents"))).alias("cents"),
            F.sum("next_cents").alias("next_cents"),
        )
        .join(advertisers.withColumn("advertises", F.lit(True)), app_month_key, "left")
        .join(categories.select("app_id", "category"), "app_id")
        .groupBy("category", "country")
        .agg(
            F.count_if(is_observed & is_advertiser).alias("advertised_months"),
            F.count_if(is_observed & ~is_advertiser).alias("other_months"),
            F.count_if(~is_observed).alias("unobserved_months"),
            compute_growth_pct(is_advertiser).alias("advertiser_growth_pct"),
            compute_growth_pct(~is_advertiser).alias("other_growth_pct"),
        )
        .withColumn(
            "lift_pp", F.col("advertiser_growth_pct") - F.col("other_growth_pct")
        )
    )
