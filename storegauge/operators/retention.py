"""Retention and lifetime value (LTV) per category, country and store."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storegauge.functions.frames import join_to_fit, partitioned_to_fit
from storegauge.functions.measures import cents_to_dollars
from storegauge.functions.quantiles import Quantile, exact_quantiles
from storegauge.operators.listings import LISTING_KEY

SEGMENT_KEY = ["category", "country", "os"]
DAYS_PER_MONTH = 30

# Maps months since install to the two vendor retention horizons averaged for that period.
PERIOD_HORIZONS = {
    0: ("retention_d1", "retention_d7"),
    1: ("retention_d30", "retention_m1"),
    3: ("retention_d90", "retention_m3"),
}
_HORIZONS = [name for pair in PERIOD_HORIZONS.values() for name in pair]


def cohort_retention(
    retention: DataFrame,
    categories: DataFrame,
    estimates: DataFrame,
    in_listing_order: bool = False,
) -> DataFrame:
    """Compute percent retention after 0, 1 and 3 months, per segment and install month.

    Vendor retention has no country, so a cohort counts once in every country where its app has an
    estimate on the cohort date. ``cohort_size`` counts apps. ``estimates`` may be the raw load log:
    it is deduplicated within the join stage, so the joined rows need no extra shuffle. Set
    ``in_listing_order`` if estimates are mostly sorted by listing, so that map-side aggregation
    reduces the shuffle.
    """
    cohort_key = ["app_id", "cohort_date"]
    app_country_dates = estimates.selectExpr(
        "app_id", "country", "period_date AS cohort_date"
    )
    cohorts = retention.join(categories, "app_id").select(
        *cohort_key, "os", "category", *_HORIZONS
    )
    if in_listing_order:
        country_cohorts = _join_by_date_bitmap(app_country_dates, cohorts)
    else:
        country_cohorts = join_to_fit(app_country_dates, cohorts, cohort_key).distinct()
    stack_args = ", ".join(
        f"{period}, coalesce(({early} + {late}) / 2, {early}, {late})"
        for period, (early, late) in PERIOD_HORIZONS.items()
    )
    return (
        country_cohorts.groupBy(*SEGMENT_KEY, "cohort_date")
        .agg(
            *(F.avg(name).alias(name) for name in _HORIZONS),
            F.count("*").alias("cohort_size"),
        )
        .selectExpr(
            *SEGMENT_KEY,
            "cohort_date AS cohort_month",
            f"stack({len(PERIOD_HORIZONS)}, {stack_args}) AS (period, retention_pct)",
            "cohort_size",
        )
        .dropna(subset="retention_pct")
    )


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Build one retention curve per segment, weighting all install months equally."""
    return cohorts.groupBy(*SEGMENT_KEY, "period").agg(
        F.avg("retention_pct").alias("retention_pct"),
        (F.avg("retention_pct") / 100).alias("retention_rate"),
        F.count("*").alias("cohorts"),
    )


def ltv_from_active_users(
    monthly_estimates: DataFrame,
    users: DataFrame,
    listings: DataFrame,
    curve: DataFrame,
) -> DataFrame:
    """Compute cumulative LTV per user from ``arpdau``, a segment's daily revenue per active user."""
    monthly_users = users.filter(
        "time_period = 'month' AND active_users > 0"
    ).selectExpr(*LISTING_KEY, "period_date AS month", "active_users")
    categories = listings.selectExpr(*LISTING_KEY, "category_id AS category").dropna()
    monthly_arpu = cents_to_dollars(F.sum("revenue_cents")) / F.sum("active_users")
    segments = (
        monthly_estimates.filter("revenue_cents > 0")
        .join(monthly_users.join(categories, LISTING_KEY), [*LISTING_KEY, "month"])
        .groupBy(*SEGMENT_KEY)
        .agg((monthly_arpu / DAYS_PER_MONTH).alias("arpdau"))
    )
    return _compute_ltv_along_curve(
        segments, curve, "arpdau", F.col("arpdau") * DAYS_PER_MONTH
    )


def ltv_from_rpd(rpd: DataFrame, categories: DataFrame, curve: DataFrame) -> DataFrame:
    """Compute cumulative LTV per download from the median positive lifetime RPD over all months."""
    positive_rpd = rpd.filter("lifetime_rpd_usd > 0").join(
        categories.select("unified_app_id", "category").distinct(), "unified_app_id"
    )
    segments = exact_quantiles(
        positive_rpd, SEGMENT_KEY, {"median_rpd": Quantile("lifetime_rpd_usd")}
    )
    return _compute_ltv_along_curve(segments, curve, "median_rpd", F.col("median_rpd"))


def compute_segment_metrics(
    ltv: DataFrame, curve: DataFrame, basis_col: str
) -> DataFrame:
    """Return each segment's LTV input (``basis_col``), 30- and 90-day LTV, and retention."""
    return (
        ltv.select(*SEGMENT_KEY, "period", basis_col, "ltv_usd")
        .unionByName(
            curve.select(*SEGMENT_KEY, "period", "retention_pct"),
            allowMissingColumns=True,
        )
        .groupBy(*SEGMENT_KEY)
        .agg(
            F.max(basis_col).alias(basis_col),
            F.expr("max(ltv_usd) FILTER (WHERE period <= 1) AS ltv_30"),
            F.expr("max(ltv_usd) FILTER (WHERE period <= 3) AS ltv_90"),
            F.expr("max(retention_pct) FILTER (WHERE period = 0) AS d1_retention"),
            F.expr("max(retention_pct) FILTER (WHERE period = 1) AS d30_retention"),
        )
    )


def _join_by_date_bitmap(app_country_dates: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Join each distinct cohort to every ``country`` where its app appears on the cohort date.

    The dates of each app and country are encoded as 64-bit bitmaps, each covering one day of the
    month across 64 consecutive months. Days of the month with no cohort are filtered out first.
    """
    month_index_sql = "(year(cohort_date) * 12 + month(cohort_date))"
    bitmap_columns = {
        "_day": F.day("cohort_date"),
        "_span": F.expr(f"shiftright({month_index_sql}, 6)"),
        "_bit": F.expr(f"shiftleft(1L, {month_index_sql} & 63)"),
    }
    bitmap_key = ["app_id", "_day", "_span"]
    cohort_days = F.broadcast(
        cohorts.select(bitmap_columns["_day"].alias("_day")).distinct()
    )
    date_bitmaps = (
        app_country_dates.withColumns(bitmap_columns)
        .join(cohort_days, "_day", "left_semi")
        .groupBy(*bitmap_key, "country")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    distinct_cohorts = partitioned_to_fit(
        cohorts.withColumns(bitmap_columns), *bitmap_key
    ).distinct()
    return distinct_cohorts.join(date_bitmaps, bitmap_key).filter("_bits & _bit != 0")


def _compute_ltv_along_curve(
    segments: DataFrame, curve: DataFrame, basis_col: str, period_value: Column
) -> DataFrame:
    cumulative_window = Window.partitionBy(*SEGMENT_KEY).orderBy("period")
    ltv = F.sum(period_value * F.col("retention_rate")).over(cumulative_window)
    return curve.join(segments, SEGMENT_KEY).select(
        *SEGMENT_KEY, "period", basis_col, "retention_pct", ltv.alias("ltv_usd")
    )
