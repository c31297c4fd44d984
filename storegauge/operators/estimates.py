"""Deduplicate and aggregate the vendor's download and revenue estimates.

Most keys occur only once in the log, so partial aggregation before the shuffle would only cause
spill. Large logs are repartitioned by listing instead, and each task holds one row per key no
matter how often it was loaded. After deduplication an app has at most one row per country, store
and month, so an app that appears in every load does not skew downstream joins.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import (
    join_for_aggregate,
    join_hot_keys,
    prefilter_with_semi_join,
    partitioned_to_fit,
    repartition_by_range_to_fit,
    prefilter_with_bloom,
)
from storegauge.functions.measures import cents_to_dollars, positive_or_null
from storegauge.operators.listings import APP_MARKET_MONTH, LISTING_KEY
from storegauge.operators.rules import MarketRules

ESTIMATE_KEY = [*LISTING_KEY, "period_date", "granularity"]
CATEGORY_MONTH = ["category", "country", "month"]


def current_estimates(
    log: DataFrame, *carried: str, by_date: bool = False
) -> DataFrame:
    """Deduplicate the log to the latest load per key, replacing null metrics with 0.

    Rows with the same key and load are identical, so each column can be aggregated independently.
    Aggregating a string would make Spark sort the whole log, so the low-cardinality ``origin`` is
    hashed and mapped back afterwards. ``carried`` lists extra columns that are functionally
    dependent on the key. With ``by_date`` the log is range-partitioned by date, so the result can
    be written by month without another shuffle.
    """
    origins = log.select(
        F.struct(F.xxhash64("origin"), "origin").alias("entry")
    ).distinct()
    origin_by_hash = origins.agg(F.map_from_entries(F.collect_list("entry"))).scalar()
    if by_date:
        partitioned = repartition_by_range_to_fit(log, "period_date", *LISTING_KEY)
    else:
        partitioned = partitioned_to_fit(log, *LISTING_KEY)
    return (
        partitioned.groupBy(*ESTIMATE_KEY, *carried)
        .agg(
            F.zeroifnull(F.max_by("downloads", "load_id")).alias("downloads"),
            F.zeroifnull(F.max_by("revenue_cents", "load_id")).alias("revenue_cents"),
            F.max_by(F.xxhash64("origin"), "load_id").alias("origin"),
            F.max("load_id").alias("load_id"),
        )
        .withColumn("origin", F.try_element_at(origin_by_hash, "origin"))
    )


def monthly_estimates(estimates: DataFrame, *carried: str) -> DataFrame:
    """Filter the current estimates to monthly rows, renaming ``period_date`` to ``month``."""
    return estimates.filter("granularity = 'monthly'").selectExpr(
        *LISTING_KEY, "period_date AS month", "downloads", "revenue_cents", *carried
    )


def get_latest_revenue_candidates(
    estimates: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Return ``period_date`` and ``revenue_cents`` of rows that may be the latest with revenue.

    Candidates are the already computed ``monthly`` estimates, plus daily and weekly estimates dated
    after the latest month with positive revenue. The date is part of the key, so earlier rows do
    not need to be deduplicated.
    """
    (last_month,) = monthly.filter("revenue_cents > 0").agg(F.max("month")).first()
    sub_monthly = estimates.filter("granularity != 'monthly'")
    if last_month is not None:
        sub_monthly = sub_monthly.filter(F.col("period_date") > last_month)
    output_cols = ("period_date", "revenue_cents")
    return sub_monthly.select(*output_cols).union(
        monthly.select("month", "revenue_cents")
    )


def filter_to_market_countries(monthly: DataFrame, rules: MarketRules) -> DataFrame:
    """Filter monthly estimates to countries in a market, so only those rows are deduplicated."""
    return prefilter_with_semi_join(monthly, rules.countries, ["country"])


def unified_estimates(monthly: DataFrame, unified_listings: DataFrame) -> DataFrame:
    """Add ``unified_app_id`` to the monthly estimates, dropping listings without one."""
    return monthly.join(unified_listings, LISTING_KEY)


def own_estimates(log: DataFrame, own_listings: DataFrame) -> DataFrame:
    """Build unified monthly estimates for the publisher's apps directly from the load log.

    A single join filters the log first, so rows for other apps are never deduplicated.
    """
    own_log = join_hot_keys(
        prefilter_with_bloom(log, own_listings, "app_id"), own_listings, LISTING_KEY
    )
    return monthly_estimates(
        current_estimates(own_log, "unified_app_id"), "unified_app_id"
    )


def market_estimates(estimates: DataFrame, rules: MarketRules) -> DataFrame:
    """Sum positive revenue and downloads per unified app, market and month (null if none).

    Few rows share a month, so partial aggregation would gain little. Rows are summed after
    repartitioning by app and market, which co-locates an app's months.
    """
    return (
        estimates.join(rules.countries, "country")
        .transform(partitioned_to_fit, "unified_app_id", "market")
        .groupBy(*APP_MARKET_MONTH)
        .agg(
            cents_to_dollars(F.sum(positive_or_null("revenue_cents"))).alias(
                "estimate_usd"
            ),
            F.sum(positive_or_null("downloads")).alias("downloads"),
        )
        .filter("estimate_usd IS NOT NULL OR downloads IS NOT NULL")
    )


def aggregate_app_revenue(monthly: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category, country, month and app: ``net_cents``, and the ``cents`` and ``downloads`` of
    its earning rows, null without any. The sums reuse the shuffle of the join."""
    has_revenue = F.col("revenue_cents") > 0
    return (
        join_for_aggregate(monthly, categories.select("app_id", "category"), ["app_id"])
        .groupBy(*CATEGORY_MONTH, "app_id")
        .agg(
            F.sum("revenue_cents").alias("net_cents"),
            F.sum(positive_or_null("revenue_cents")).alias("cents"),
            F.sum(F.when(has_revenue, F.col("downloads"))).alias("downloads"),
        )
    )


def category_revenue(
    monthly: DataFrame, categories: DataFrame, *more: Column
) -> DataFrame:
    """Compute totals per category, country and month.

    ``net_usd`` is net of refunds, while the other totals cover only rows with positive revenue.
    ``more`` holds additional aggregate expressions over the output of ``aggregate_app_revenue``.
    """
    return (
        aggregate_app_revenue(monthly, categories)
        .groupBy(*CATEGORY_MONTH)
        .agg(
            cents_to_dollars(F.sum("net_cents")).alias("net_usd"),
            cents_to_dollars(F.zeroifnull(F.sum("cents"))).alias("genre_tam_usd"),
            F.zeroifnull(F.sum("downloads")).alias("downloads"),
            F.count("cents").alias("app_count"),
            *more,
        )
    )
