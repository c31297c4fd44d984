"""Coverage metrics for the estimates, gap detection and backfill planning."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.frames import join_to_fit, partitioned_to_fit
from storegauge.functions.measures import positive_or_null
from storegauge.functions.text import is_non_empty
from storegauge.operators.listings import LISTING_KEY, own_listings

BACKFILL_ENDPOINTS = ("active_users", "retention")


def summarize_estimate_coverage(
    estimate_log: DataFrame, listings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarize tracked apps, restatements and unmatched-app revenue per country and month."""

    def sum_revenue_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, positive_or_null("cents"))))

    categorized_apps = categories.selectExpr("app_id", "true AS is_categorized")
    return (
        partitioned_to_fit(estimate_log.filter("granularity = 'monthly'"), *LISTING_KEY)
        .groupBy(*LISTING_KEY, F.col("period_date").alias("month"))
        .agg(
            F.max_by("revenue_cents", "load_id").alias("cents"),
            F.expr("min(load_id) < max(load_id) AS is_restated"),
        )
        .join(
            listings.selectExpr(*LISTING_KEY, "true AS is_listed"), LISTING_KEY, "left"
        )
        .transform(join_to_fit, categorized_apps, ["app_id"], "left")
        .groupBy("country", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("app_id").alias("app_count"),
            F.count(positive_or_null("cents")).alias("earning_rows"),
            F.count_if("is_restated").alias("restated_rows"),
            sum_revenue_if(F.lit(True)).alias("revenue_cents"),
            sum_revenue_if(F.isnull("is_listed")).alias("unlisted_cents"),
            sum_revenue_if(F.isnull("is_categorized")).alias("uncategorized_cents"),
        )
    )


def approx_count_tracked_apps(
    estimate_log: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Count rows and approximate distinct apps per country and year; null keys mark totals.

    HyperLogLog sketches are built in one pass over the log and merged to produce the totals. The
    standard error is 0.8% at the default precision.
    """
    # Force a merge, because an unmerged sketch's estimate depends on insertion order.
    merged_sketch = F.hll_union(F.hll_union_agg("apps"), F.hll_union_agg("apps"))
    return (
        estimate_log.groupBy("country", F.year("period_date").alias("year"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("app_id", precision_bits).alias("apps"),
        )
        .withColumn("period_year", F.format_string("%04d", "year"))
        .cube("country", "period_year")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(merged_sketch).alias("approx_apps"),
        )
    )


def bulk_coverage(estimates: DataFrame) -> DataFrame:
    """Return the latest ``period_date`` loaded from a bulk file, or no rows if there is none."""
    bulk_estimates = estimates.filter("origin = 'file'")
    return bulk_estimates.groupBy("origin").agg(
        F.max("period_date").alias("period_date")
    )


def find_coverage_gap(
    estimates: DataFrame, today: date, lookback_days: int = 360
) -> DataFrame:
    """Return the inclusive date range to fetch, or no rows if the bulk files are up to date.

    The last bulk month is refetched because it may be incomplete. Without bulk files, the gap is
    the lookback period (one year by default) through the end of last month.
    """
    current_month_start = today.replace(day=1)
    last_month_end = current_month_start - timedelta(days=1)
    lookback_start = (last_month_end - timedelta(days=lookback_days)).replace(day=1)
    return (
        bulk_coverage(estimates)
        .agg(F.trunc(F.max("period_date"), "month").alias("last_bulk_month"))
        .select(
            F.coalesce("last_bulk_month", F.lit(lookback_start)).alias("gap_start"),
            F.nvl2(
                "last_bulk_month", F.lit(current_month_start), F.lit(last_month_end)
            ).alias("gap_end"),
        )
        .filter(F.col("gap_start") < current_month_start)
    )


def build_backfill_worklist(
    listings: DataFrame,
    games: DataFrame,
    responses: DataFrame,
    start: date,
    end: date,
    endpoints: Sequence[str] = BACKFILL_ENDPOINTS,
) -> DataFrame:
    """Build a request per calendar year for each mapped app and endpoint not yet fetched.

    An app and endpoint pair counts as fetched once it has any successful response.
    """
    request_key = ["endpoint", "app_id", "os"]
    mapped_apps = (
        own_listings(listings, games)
        .filter(F.col("os").isin("ios", "android") & is_non_empty("app_id"))
        .select("app_id", "os")
        .distinct()
    )
    successful_responses = responses.filter(
        F.col("endpoint").isin(*endpoints) & (F.col("http_status") == 200)
    )
    return (
        mapped_apps.withColumn("endpoint", F.explode(F.lit(list(endpoints))))
        .join(
            successful_responses.select(*request_key).distinct(),
            request_key,
            "left_anti",
        )
        .withColumn("year", F.explode(F.sequence(F.lit(start.year), F.lit(end.year))))
        .select(
            *request_key,
            F.greatest(F.expr("make_date(year, 1, 1)"), F.lit(start)).alias(
                "slice_start"
            ),
            F.least(F.expr("make_date(year, 12, 31)"), F.lit(end)).alias("slice_end"),
        )
    )
