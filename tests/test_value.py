"""Tests for retention, lifetime value (LTV), forecasts and fitted models."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from storegauge.operators import curves, decline, forecasts, retention
from storegauge.queries.context import SCORE_MONTH, build_models
from storegauge.queries.statements import get_equivalent_sql
from storegauge.queries.value import predict_revenue_decline
from tests.helpers import (
    assert_matches_sql,
    make_df,
    given,
    month,
    collect_sorted_rows,
    sample_rules,
)

MONTHLY_SCHEMA = """app_id string, country string, os string, month date, downloads bigint,
    revenue_cents bigint"""
CATEGORIES_SCHEMA = "app_id string, category string, unified_app_id string"
COMPOSITE_SCHEMA = """genre string, market string, accuracy_tier string, composite_mid_usd double,
    estimate_usd double"""


def test_cohort_is_counted_once_per_app_country(spark):
    retention_values = {"retention_d1": 40, "retention_d7": 20, "retention_d30": 10}
    estimate_keys = [
        ("VN", "ios", month(1)),
        ("VN", "android", month(1)),
        ("SG", "ios", month(2)),
    ]
    cohorts_df = retention.cohort_retention(
        given(
            spark,
            "app_retention",
            {"app_id": "a", "cohort_date": month(1)} | retention_values,
        ),
        make_df(spark, CATEGORIES_SCHEMA, [("a", "RPG", None)]),
        given(
            spark,
            "app_estimates",
            *(
                {"app_id": "a", "country": c, "os": os, "period_date": day}
                for c, os, day in estimate_keys
            ),
        ),
    )
    assert collect_sorted_rows(
        cohorts_df, "country", "period", "retention_pct", "cohort_size"
    ) == [
        ("VN", 0, 30.0, 1),
        ("VN", 1, 10.0, 1),
    ]


def test_ltv_accumulates_over_retention_curve(spark):
    ltv_df = retention.ltv_from_rpd(
        make_df(
            spark,
            "unified_app_id string, country string, os string, lifetime_rpd_usd double",
            [("u", "VN", "ios", 1.0), ("v", "VN", "ios", 3.0), ("v", "VN", "ios", 0.0)],
        ),
        make_df(
            spark,
            CATEGORIES_SCHEMA,
            [("a", "RPG", "u"), ("b", "RPG", "u"), ("c", "RPG", "v")],
        ),
        make_df(
            spark,
            """category string, country string, os string, period int, retention_pct double,
            retention_rate double""",
            [
                ("RPG", "VN", "ios", n, pct, pct / 100)
                for n, pct in ((0, 30), (1, 10), (3, 5))
            ],
        ),
    )
    assert collect_sorted_rows(ltv_df, "period", "ltv_usd") == [
        (0, 0.6),
        (1, 0.8),
        (3, 0.9),
    ]


def test_forecast_stops_at_first_month_without_revenue(spark):
    launches_df = given(
        spark,
        "launch_revenue",
        {
            "product_code": "RPG",
            "ob_date": date(2025, 1, 31),
            "m0": 100,
            "m1": 200,
            "m3": 50,
        },
        {"product_code": "no first month", "ob_date": month(1), "m1": 5},
        {"product_code": "no second month", "ob_date": month(1), "m0": 5},
    )
    product_codes = ("RPG", "no first month", "no second month")
    games_df = given(
        spark,
        "company_games",
        *({"product_code": code, "genre": code} for code in product_codes),
    )
    forecast_df = forecasts.forecast_calibrated(
        launches_df, games_df, make_df(spark, COMPOSITE_SCHEMA, []), sample_rules(spark)
    )
    assert collect_sorted_rows(forecast_df.drop("market")) == [
        ("RPG", 0, date(2025, 2, 28), 1.0, 0.5, 10.0, 5.0, 15.0),
        ("RPG", 1, date(2025, 2, 28), 1.0, 0.5, 20.0, 10.0, 30.0),
    ]


def test_single_launch_uses_default_volatility(spark):
    curve_df = forecasts.forecast_mean_curve(
        given(spark, "launch_revenue", {"product_code": "K", "m0": 100, "m1": 50}),
        given(spark, "company_games", {"product_code": "K"}),
        sample_rules(spark),
        months_ahead=3,
    )
    assert collect_sorted_rows(curve_df) == [
        ("VN", 0, 0.3, 100.0, 70.0, 130.0),
        ("VN", 1, 0.3, 50.0, 35.0, 65.0),
        ("VN", 2, 0.3, None, None, None),
    ]


def test_decay_fit_recovers_power_law_parameters(spark):
    monthly_rows = [
        (app_id, "VN", "ios", month(1 + age), 0, 6000000 // age)
        for app_id, max_age in (("fits", 6), ("too young", 5))
        for age in range(1, max_age + 1)
    ]
    listings = (
        {"app_id": app_id, "release_date": date(2025, 1, 31)}
        for app_id in ("fits", "too young")
    )
    fit_df = curves.launch_decay_fit(
        make_df(spark, MONTHLY_SCHEMA, monthly_rows),
        given(spark, "app_listings", *listings),
    )
    assert collect_sorted_rows(fit_df) == [
        pytest.approx(("fits", "VN", "ios", 6, -1, 60000, 60000 / 7))
    ]


@pytest.fixture(scope="module")
def scored(spark, data_root):
    return predict_revenue_decline(spark, str(data_root / "sf0.01"))


def test_every_eligible_row_has_risk_score_and_label(scored, data_root):
    labels_sql = f"""
        WITH monthly AS ({get_equivalent_sql("monthly_estimates")})
        SELECT app_id, country, os, m.revenue_cents,
               coalesce(later.revenue_cents * 5 < m.revenue_cents, true) AS collapsed
        FROM monthly m
        LEFT JOIN (FROM monthly WHERE month = DATE '{SCORE_MONTH}' + INTERVAL 3 MONTH) later
            USING (app_id, country, os)
        WHERE m.month = DATE '{SCORE_MONTH}' AND m.revenue_cents > 0"""
    valid_df = scored.where("risk BETWEEN 0 AND 1").drop("risk")
    assert_matches_sql(valid_df, data_root / "sf0.01", labels_sql)


def test_risk_meets_auc_threshold_on_holdout_set(scored):
    predictions_pdf = pd.DataFrame(
        collect_sorted_rows(scored, "risk", "collapsed"), columns=["risk", "collapsed"]
    )
    num_positives = predictions_pdf.collapsed.sum()
    num_negatives = (~predictions_pdf.collapsed).sum()
    mann_whitney_u = (
        predictions_pdf.risk.rank()[predictions_pdf.collapsed].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert min(num_positives, num_negatives) >= 100
    assert mann_whitney_u / (num_positives * num_negatives) >= 0.8


def test_future_data_does_not_leak_into_risk_scores(spark, data_root, scored):
    models = build_models(spark, str(data_root / "sf0.01"))
    point_in_time_df = decline.predict_revenue_decline(
        models.monthly_estimates.where(F.col("month") <= SCORE_MONTH),
        models.source("app_retention").where(F.col("cohort_date") <= SCORE_MONTH),
        SCORE_MONTH,
    )
    risk_scores = [
        [row[-1] for row in collect_sorted_rows(df)]
        for df in (point_in_time_df, scored)
    ]
    assert risk_scores[0] == pytest.approx(risk_scores[1], abs=1e-8)


def test_scoring_handles_empty_or_single_class_training_data(spark):
    constant_revenue_df = make_df(
        spark,
        MONTHLY_SCHEMA,
        [("a", "VN", "ios", month(n), None, 100) for n in range(1, 9)],
    )
    for score_month, expected_risk in ((month(2), 0.5), (month(6), 0.0)):
        predictions_df = decline.predict_revenue_decline(
            constant_revenue_df, given(spark, "app_retention"), score_month
        )
        assert collect_sorted_rows(predictions_df, "risk") == [(expected_risk,)]
