"""Predict app revenue collapse to support decisions on sunsetting games."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storegauge.functions.measures import month_index, positive_or_null
from storegauge.operators.listings import LISTING_KEY
from storegauge.storage.scratch import materialize


def _build_month_window(
    frame_start: str, frame_end: str, series: str = ", ".join(LISTING_KEY)
) -> str:
    """Build a SQL window over calendar months, using a RANGE frame so gaps are preserved."""
    return f"OVER (PARTITION BY {series} ORDER BY month_no RANGE BETWEEN {frame_start} AND {frame_end})"


_LAST_TWO_MONTHS_WINDOW = _build_month_window("1 PRECEDING", "CURRENT ROW")
_LAST_QUARTER_WINDOW = _build_month_window("3 PRECEDING", "1 PRECEDING")
_PRIOR_QUARTER_WINDOW = _build_month_window("6 PRECEDING", "3 PRECEDING")
_CUMULATIVE_WINDOW = _build_month_window("UNBOUNDED PRECEDING", "CURRENT ROW")

# To avoid leakage, no feature uses data from after the row's month. Nulls are imputed as 0.
FEATURES = {
    "revenue_momentum": f"log_revenue - avg(log_revenue) {_LAST_QUARTER_WINDOW}",
    "revenue_trend": f"avg(log_revenue) {_LAST_TWO_MONTHS_WINDOW} - avg(log_revenue) {_PRIOR_QUARTER_WINDOW}",
    "fall_from_peak": f"log_revenue - max(log_revenue) {_CUMULATIVE_WINDOW}",
    "download_momentum": f"log_downloads - avg(log_downloads) {_LAST_QUARTER_WINDOW}",
    "download_trend": f"avg(log_downloads) {_LAST_TWO_MONTHS_WINDOW} - avg(log_downloads) {_PRIOR_QUARTER_WINDOW}",
    "revenue_per_download": f"log_rpd - avg(log_rpd) {_CUMULATIVE_WINDOW}",
    "youth": f"1 / (1 + month_no - min(month_no) {_CUMULATIVE_WINDOW})",
    "retention_shift": f"last(retention_shift, true) {_CUMULATIVE_WINDOW}",
}


def decline_cases(
    monthly: DataFrame,
    retention: DataFrame,
    horizon_months: int = 3,
    collapse_ratio: float = 0.2,
) -> DataFrame:
    """Build features and the ``collapsed`` label for each listing-month with positive revenue.

    The label is true if, ``horizon_months`` later, the listing has no row or its revenue is below
    ``collapse_ratio`` times the current month's revenue.
    """
    cohort_window = _build_month_window(
        "UNBOUNDED PRECEDING", "CURRENT ROW", series="app_id, os"
    )
    # A cohort dated after the first of a month only becomes available in the following month.
    available_month = month_index(F.date_sub("cohort_date", 1)) + 1
    retention_shifts = (
        retention.groupBy("app_id", "os", available_month.alias("month_no"))
        .agg(F.avg("retention_d1").alias("d1"))
        .withColumn("retention_shift", F.expr(f"(d1 - avg(d1) {cohort_window}) / 100"))
    )
    horizon_bound = f"{horizon_months} FOLLOWING"
    future_revenue_sql = (
        f"max(revenue_cents) {_build_month_window(horizon_bound, horizon_bound)}"
    )
    log_revenue = F.ln(positive_or_null("revenue_cents"))
    log_downloads = F.ln(positive_or_null("downloads"))
    return (
        monthly.withColumns(
            {
                "month_no": month_index("month"),
                "log_revenue": log_revenue,
                "log_downloads": log_downloads,
                "log_rpd": log_revenue - log_downloads,
            }
        )
        .join(retention_shifts, ["app_id", "os", "month_no"], "left")
        .selectExpr(
            *LISTING_KEY,
            "month",
            "revenue_cents",
            f"coalesce({future_revenue_sql} < revenue_cents * {collapse_ratio}BD, true) AS collapsed",
            *(
                f"coalesce({feature_sql}, 0d) AS {name}"
                for name, feature_sql in FEATURES.items()
            ),
        )
        .filter("revenue_cents > 0")
    )


def predict_revenue_decline(
    monthly: DataFrame, retention: DataFrame, score_month: date, horizon_months: int = 3
) -> DataFrame:
    """Predict each listing's collapse ``risk`` for ``score_month``, alongside its current label.

    Trains a logistic regression on all examples whose label was known by that month.
    """
    examples = decline_cases(monthly, retention, horizon_months).filter(
        F.col("month") <= score_month
    )
    examples = materialize(examples, "decline-cases")
    training_data = examples.filter(
        F.add_months("month", horizon_months) <= score_month
    )
    return examples.filter(F.col("month") == score_month).select(
        *LISTING_KEY,
        "revenue_cents",
        "collapsed",
        _fit_risk_model(training_data).alias("risk"),
    )


def _fit_risk_model(training_data: DataFrame) -> Column:
    """Fit the model and return it as a column expression, or 0.5 if there is no training data."""
    if training_data.isEmpty():
        return F.lit(0.5)
    examples = training_data.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("collapsed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(examples)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
