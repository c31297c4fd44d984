"""Tests for actuals, calibration and blended estimates, using hand-computed cases."""

import random
from datetime import date
from itertools import count
from statistics import median

import pytest

from storegauge.operators import (
    actuals,
    calibration,
    estimates,
    iap_rates,
    rpd,
    triangulation,
)
from tests.helpers import (
    assert_same_rows,
    make_df,
    given,
    month,
    collect_sorted_rows,
    sample_rules,
)

RANKS_SCHEMA = "unified_app_id string, market string, month date, best_rank int"
OBSERVATIONS_SCHEMA = """product_code string, market string, genre_key string, configured_rate double,
    gross_usd double, estimate_usd double, implied_rate double"""
UNIFIED_SCHEMA = """unified_app_id string, country string, os string, month date, downloads bigint,
    revenue_cents bigint"""


def compute_benchmark(spark, *monthly_rows):
    """Build a benchmark DataFrame for one game from ``(month, estimate, actual)`` tuples."""
    return make_df(
        spark,
        """product_code string, market string, genre string, unified_app_id string, period int,
        month date, estimate_usd double, actual_usd double, variance_pct double""",
        [
            (
                "K",
                "Vietnam",
                None,
                "u",
                5,
                month_start,
                estimate,
                actual,
                (estimate / actual - 1) * 100,
            )
            for month_start, estimate, actual in monthly_rows
        ],
    )


def test_current_estimates_keeps_latest_load_even_with_lower_or_null_values(spark):
    key = {"app_id": "a", "period_date": month(1)}
    restated_row = key | {
        "load_id": 9,
        "downloads": None,
        "revenue_cents": -5,
        "origin": "api",
    }
    estimate_log_df = given(
        spark,
        "app_estimates",
        restated_row,
        restated_row,
        key | {"downloads": 7, "revenue_cents": 7},
    )
    current_df = estimates.current_estimates(estimate_log_df)
    assert collect_sorted_rows(current_df, "downloads", "revenue_cents", "origin") == [
        (0, -5, "api")
    ]


def test_calendar_revenue_handles_month_offsets_relaunches_and_iap_rates(spark):
    launches_df = given(
        spark,
        "launch_revenue",
        {
            "product_code": "rpg",
            "ob_date": date(2025, 1, 31),
            "m0": 10,
            "m1": 0,
            "m3": 5,
            "m4": 6,
        },
        {"product_code": "rpg", "ob_date": date(2025, 4, 2), "m0": 50, "m1": -1},
        {"product_code": "rpg", "m0": 99},
        *(
            {"product_code": code, "ob_date": month(1), "m0": 100}
            for code in ("other", "free", "lost")
        ),
        {"product_code": "abroad", "market": "Mars", "ob_date": month(1), "m0": 100},
    )
    games_df = given(
        spark,
        "company_games",
        {"product_code": "rpg", "genre": " RPG "},
        {"product_code": "other"},
        {"product_code": "free", "iap_pct_override": 0.0},
        {"product_code": "abroad", "market": "Mars", "genre": "RPG"},
    )
    revenue_df = actuals.calendar_revenue(launches_df, games_df, sample_rules(spark))
    assert collect_sorted_rows(
        revenue_df, "product_code", "month", "period", "actual_usd"
    ) == [
        ("abroad", month(1), 0, 2.0),
        ("free", month(1), 0, 0.0),
        ("other", month(1), 0, 5.0),
        ("rpg", month(1), 0, 1.0),
        ("rpg", month(4), 0, 5.0),
        ("rpg", month(5), 4, 0.6),
    ]


def test_iap_sensitivity_finds_best_fit_multiplier(spark):
    observations_df = make_df(
        spark, OBSERVATIONS_SCHEMA, [("K", "Vietnam", "rpg", 0.1, 1000.0, 50.0, 0.05)]
    )
    assert collect_sorted_rows(iap_rates.iap_sensitivity(observations_df)) == [
        ("rpg", "Vietnam", 1, 0.1, 0.05, 0.5, 0.05, 0.0, True)
    ]


def test_refit_rates_matches_python_reference_implementation(spark):
    rng = random.Random(2)
    rates_by_game = {
        (f"g{n}", f"genre{n % 6}"): [
            base_rate * rng.uniform(0.9, 1.1) for _ in range(rng.randint(1, 5))
        ]
        for n, base_rate in enumerate(0.1 * rng.lognormvariate(0, 1) for _ in range(90))
    }
    rates_by_game["alone", "rare"] = [0.5]

    expected, active_games = {}, dict(rates_by_game)
    for iteration in count(1):
        outliers = []
        for (code, genre), implied_rates in active_games.items():
            pooled_rates = [
                x
                for (_, other_genre), xs in active_games.items()
                if other_genre == genre
                for x in xs
            ]
            rate = median(pooled_rates) if len(pooled_rates) > 1 else 0.1
            errors = [abs(x - rate) / rate * 100 for x in implied_rates]
            is_outlier = median(errors) > 60 and min(errors) >= 15
            expected[code] = (
                code,
                "VN",
                genre,
                iteration if is_outlier else None,
                rate,
                median(errors),
            )
            outliers += [(code, genre)] * is_outlier
        if not outliers:
            break
        active_games = {
            key: implied_rates
            for key, implied_rates in active_games.items()
            if key not in outliers
        }
    assert iteration > 2

    rows = [
        (code, "VN", genre, 0.1, 1000.0, 1000 * x, x)
        for (code, genre), xs in rates_by_game.items()
        for x in xs
    ]
    refitted_df = iap_rates.refit_rates_until_stable(
        make_df(spark, OBSERVATIONS_SCHEMA, rows)
    )
    assert_same_rows(refitted_df.collect(), list(expected.values()))


def test_weighted_calibration_gives_recent_months_double_weight(spark):
    benchmark_df = compute_benchmark(
        spark,
        (month(12), 10.0, 10.0),
        (month(5), 10.0, 20.0),
        (month(4), 10.0, 40.0),
        (month(3), 10.0, 100.0),
        (month(24), 400.0, 100.0),
    )
    columns = (
        "genre",
        "rank_bucket",
        "calibration_factor",
        "interval_low",
        "interval_high",
    )
    for rank_rows, expected_bucket in (
        ([], "all"),
        ([("other", "Vietnam", month(1), 3)], "longtail"),
    ):
        factors_df = calibration.calibration_weighted(
            benchmark_df, make_df(spark, RANKS_SCHEMA, rank_rows)
        )
        assert collect_sorted_rows(factors_df, *columns) == [
            ("Unknown", expected_bucket, 3.6, 1.0, 10.0)
        ]


def test_calibration_factor_excludes_holdout_months(spark):
    benchmark_df = compute_benchmark(
        spark, (month(1), 10.0, 20.0), (month(2), 30.0, 60.0), (month(3), 40.0, 100.0)
    )
    evaluation_df = calibration.evaluate_calibration_holdout(
        benchmark_df, test_from=month(3)
    )
    assert collect_sorted_rows(evaluation_df) == [
        ("Unknown", "Vietnam", 2, 1, 2.0, 60.0, 20.0)
    ]


def test_monthly_and_lifetime_revenue_per_download(spark):
    monthly_metrics = [(0, 500), (10, 0), (0, -900), (10, 3500)]
    rows = [
        ("u", "VN", "ios", month(n), *metrics)
        for n, metrics in enumerate(monthly_metrics, start=1)
    ]
    rpd_df = rpd.rpd_model(
        make_df(spark, UNIFIED_SCHEMA, [*rows, ("u", "US", "ios", month(1), 1, 1)])
    )
    assert collect_sorted_rows(rpd_df, "month", "rpd_usd", "lifetime_rpd_usd") == [
        (month(1), None, None),
        (month(2), None, 0.5),
        (month(4), 3.5, 2.0),
    ]


def test_download_signals_use_primary_country_median_rpd(spark):
    country_metrics = [("MY", 40, 10000), ("MY", 0, 555), ("US", 40, 10000)]
    unified_df = make_df(
        spark,
        f"{UNIFIED_SCHEMA}, sub_genre string",
        [
            ("u", country, "ios", month(1), *metrics, "Idle")
            for country, *metrics in country_metrics
        ],
    )
    signals_df = triangulation.compute_download_signals(
        triangulation.aggregate_downloads(unified_df, "sub_genre"),
        make_df(
            spark,
            "sub_genre string, country string, median_rpd double",
            [("Idle", "SG", 2.0)],
        ),
        sample_rules(spark),
    )
    assert collect_sorted_rows(
        signals_df, "country", "synth_usd", "best_estimate_usd", "confidence"
    ) == [
        ("MY", 80.0, pytest.approx(91.43, abs=0.005), "MEDIUM"),
        ("US", None, 100.0, "LOW"),
    ]


def test_composite_interval_narrows_with_more_signals(spark):
    composite_df = triangulation.composite_benchmark(
        compute_benchmark(spark, (month(1), 50.0, 100.0), (month(2), 50.0, 100.0)),
        make_df(
            spark,
            "genre string, market string, calibration_factor double",
            [
                ("Unknown", "Vietnam", 1.0),
                ("Unknown", "Vietnam", 3.0),
                ("RPG", "Vietnam", 9.0),
            ],
        ),
        make_df(
            spark,
            "unified_app_id string, country string, month date, best_estimate_usd double",
            [
                ("u", "VN", month(1), 30.0),
                ("u", "VN", month(1), 50.0),
                ("u", "VN", month(2), -4.0),
            ],
        ),
        make_df(
            spark,
            "product_code string, market string, month date, rank_estimate_usd double",
            [("K", "Vietnam", month(1), 120.0)],
        ),
        sample_rules(spark),
    )
    interval_columns = ("composite_low_usd", "composite_mid_usd", "composite_high_usd")
    assert collect_sorted_rows(
        composite_df, "confidence", "signals_used", *interval_columns
    ) == [
        pytest.approx(
            ("HIGH", "revenue,downloads,rank", 87.59, 103.05, 118.51), abs=0.005
        ),
        ("LOW", "revenue", 70.0, 100.0, 130.0),
    ]
