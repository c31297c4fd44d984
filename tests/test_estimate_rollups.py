"""Tests for vendor estimate rollups, using hand-computed cases."""

import math
from datetime import UTC, date, datetime

import pytest

from storegauge.operators import (
    advertising,
    audience,
    coverage,
    curves,
    estimates,
    forecasts,
    listings,
    reclassification,
    rpd,
)
from tests.helpers import (
    given,
    model_rows,
    month,
    collect_sorted_rows,
    sample_rules,
    session_setting,
)

DEFAULT_DIMENSIONS = {"country": "VN", "os": "ios"}


def make_rpg_categories_df(spark, app_ids):
    return model_rows(
        spark, "app_id", [(app_id,) for app_id in app_ids], category="RPG"
    )


def test_current_estimates_keeps_entire_latest_record_regardless_of_origin(spark):
    loads = [(1, 5, "file"), (3, None, "partner"), (2, 7, "api")]
    estimate_log_df = model_rows(
        spark,
        "load_id downloads origin",
        loads,
        app_id="a",
        period_date=month(1),
        granularity="monthly",
        revenue_cents=1,
        **DEFAULT_DIMENSIONS,
    )
    assert collect_sorted_rows(
        estimates.current_estimates(estimate_log_df), "downloads", "origin"
    ) == [(0, "partner")]


def test_app_category_uses_first_categorized_listing_by_country_then_store(spark):
    rows = [
        ("a", "AU", "ios", "NaN", "Skipped"),
        ("a", "SG", "ios", "Puzzle", "Later store"),
        ("a", "SG", "android", "RPG", "Chosen"),
        ("a", "VN", "android", "Casino", "Later country"),
        *(
            ("b", country, "ios", placeholder, "None")
            for country, placeholder in zip("XYZ", ["", "0", None])
        ),
    ]
    listings_df = model_rows(
        spark, "app_id country os category_id app_name", rows, unified_app_id="u"
    )
    assert collect_sorted_rows(listings.app_category(listings_df)) == [
        ("a", "RPG", "Chosen", "u")
    ]


def test_market_estimates_sum_only_positive_values_from_market_countries(spark):
    rows = [
        ("u", "SG", 150, -4),
        ("u", "MY", 50, 3),
        ("u", "MY", -900, 2),
        ("u", "VN", 0, 8),
    ]
    rows += [("u", "US", 700, 7), ("idle", "VN", -1, 0)]
    unified_df = model_rows(
        spark, "unified_app_id country revenue_cents downloads", rows, month=month(1)
    )
    totals_df = estimates.market_estimates(unified_df, sample_rules(spark))
    assert collect_sorted_rows(totals_df, "market", "estimate_usd", "downloads") == [
        ("Straits", 2.0, 5),
        ("Vietnam", None, 8),
    ]


def test_refunds_reduce_net_revenue_but_not_category_tam(spark):
    rows = [
        ("a", 300, 1),
        ("a", 200, 2),
        ("b", -100, 40),
        ("c", 0, 50),
        ("unlisted", 900, 9),
    ]
    monthly_df = model_rows(
        spark,
        "app_id revenue_cents downloads",
        rows,
        month=month(1),
        **DEFAULT_DIMENSIONS,
    )
    totals_df = estimates.category_revenue(
        monthly_df, make_rpg_categories_df(spark, "abc")
    )
    assert collect_sorted_rows(
        totals_df, "net_usd", "genre_tam_usd", "downloads", "app_count"
    ) == [(4, 5, 3, 1)]


def test_coverage_distinguishes_restatements_from_duplicates_and_counts_unknown_apps(
    spark,
):
    loads = [
        (1, "a", 999),
        (2, "a", 100),
        (3, "b", 20),
        (3, "b", 20),
        (4, "c", 3),
        (5, "d", -5),
    ]
    estimate_log_df = model_rows(
        spark,
        "load_id app_id revenue_cents",
        loads,
        period_date=month(1),
        granularity="monthly",
        **DEFAULT_DIMENSIONS,
    )
    listings_df = given(spark, "app_listings", {"app_id": "a"}, {"app_id": "b"})
    assert collect_sorted_rows(
        coverage.summarize_estimate_coverage(
            estimate_log_df, listings_df, make_rpg_categories_df(spark, "a")
        )
    ) == [("VN", month(1), 4, 4, 3, 1, 123, 3, 23)]


def test_best_monthly_rank_considers_all_grossing_charts_in_market(spark):
    rows = [
        ("SG", date(2025, 1, 5), "topgrossing", 30),
        ("MY", date(2025, 1, 31), "topgrossingapplications", 12),
        ("MY", date(2025, 1, 9), "topfree", 1),
        ("MY", date(2025, 1, 2), "topgrossing", None),
        ("SG", date(2025, 2, 1), "topgrossing", 2),
    ]
    charts_df = model_rows(
        spark, "country chart_date chart_type chart_rank", rows, app_id="a", os="ios"
    )
    listings_df = model_rows(
        spark, "country", [("SG",), ("MY",)], app_id="a", os="ios", unified_app_id="u"
    )
    assert collect_sorted_rows(
        listings.best_grossing_rank(charts_df, listings_df, sample_rules(spark))
    ) == [
        ("u", "Straits", month(1), 12, 2),
        ("u", "Straits", month(2), 2, 1),
    ]


def test_revenue_inversely_proportional_to_rank_has_slope_minus_one(spark):
    rank_rows = [
        ("a", 1),
        ("a", 9),
        ("b", 4),
        ("c", 50),
        ("unranked", 0),
        ("refunded", 2),
    ]
    revenue_rows = [
        ("a", 100_000),
        ("b", 25_000),
        ("c", 2_000),
        ("unranked", 7),
        ("refunded", -7),
    ]
    curve_df = curves.rank_revenue_curve(
        model_rows(
            spark,
            "app_id revenue_cents",
            revenue_rows,
            month=month(1),
            **DEFAULT_DIMENSIONS,
        ),
        model_rows(
            spark,
            "app_id chart_rank",
            rank_rows,
            chart_date=month(1),
            chart_type="topgrossing",
            **DEFAULT_DIMENSIONS,
        ),
    )
    assert collect_sorted_rows(
        curve_df, "points", "slope", "r_squared", "rank10_usd"
    ) == [(3, -1, 1, 100)]


@pytest.fixture(scope="module")
def rpd_series(spark):
    rows = [
        ("a", 1, 9.0, 9.0),
        ("a", 2, 5.0, 1.0),
        ("b", 1, 2.0, 2.0),
        ("b", 2, None, -4.0),
    ]
    rows += [("c", 1, 3.0, 6.0), ("c", 2, None, None), ("unclassified", 1, None, 0.0)]
    return model_rows(
        spark,
        "unified_app_id month rpd_usd lifetime_rpd_usd",
        rows,
        **DEFAULT_DIMENSIONS,
    )


def test_rpd_distribution_uses_latest_non_null_value_per_series(rpd_series):
    # The latest non-null lifetime RPD values are -4, 0, 1 and 6.
    assert collect_sorted_rows(rpd.rpd_distribution(rpd_series)) == [
        (7, 4, 4, 4, -1, 0.5, 2.25)
    ]


def test_subgenre_rpd_uses_latest_positive_value_per_series(spark, rpd_series):
    sub_genres_df = model_rows(
        spark, "unified_app_id", ["a", "b", "c"], sub_genre="Idle"
    )
    assert collect_sorted_rows(rpd.subgenre_rpd(rpd_series, sub_genres_df)) == [
        ("Idle", "VN", 3, 1.5, 2, 4)
    ]


def test_advertising_lift_does_not_treat_missing_months_or_rows_as_revenue_loss(spark):
    rows = [
        ("grows", "ios", month(1), 100),
        ("grows", "ios", month(2), 150),
        ("grows", "android", month(1), 5000),
        ("not delivered", "ios", month(1), 9000),
        ("flat", "ios", month(1), 300),
        ("flat", "ios", month(2), 300),
        ("closed", "ios", month(1), 100),
        ("closed", "ios", month(2), 0),
    ]
    monthly_df = model_rows(spark, "app_id os month revenue_cents", rows, country="VN")
    campaigns = [
        ("grows", date(2025, 1, 20)),
        ("not delivered", month(1)),
        ("grows", month(2)),
    ]
    ads_df = model_rows(spark, "app_id period_date", campaigns, country="VN")
    lift_df = advertising.advertising_lift(
        monthly_df, make_rpg_categories_df(spark, {row[0] for row in rows}), ads_df
    )
    assert collect_sorted_rows(lift_df) == [("RPG", "VN", 1, 2, 1, 50, -25, 75)]


def test_monetization_gap_ranks_ties_equally_and_leaves_apps_without_revenue_unranked(
    spark,
):
    user_rows = [("a", 2, "month", 200), ("a", 2, "day", 50), ("a", 1, "month", 160)]
    user_rows += [("b", 2, "month", 200), ("c", 2, "month", 10), ("d", 2, "month", 900)]
    user_rows += [("d", 4, "month", 1), ("e", 2, "month", 0)]
    active_users_df = model_rows(
        spark,
        "app_id period_date time_period active_users",
        [
            (app_id, month(month_number), *rest)
            for app_id, month_number, *rest in user_rows
        ],
        **DEFAULT_DIMENSIONS,
    )
    revenue_rows = [("a", -5), ("b", 70), ("c", 70), ("e", 99)]
    monthly_df = model_rows(
        spark,
        "app_id revenue_cents",
        revenue_rows,
        month=month(2),
        **DEFAULT_DIMENSIONS,
    )
    gaps_df = audience.monetization_gap(
        audience.audiences(
            active_users_df, monthly_df, make_rpg_categories_df(spark, "abcde")
        )
    )
    columns = (
        "app_id",
        "mau",
        "stickiness",
        "mau_growth",
        "user_rank",
        "revenue_rank",
        "rank_gap",
    )
    assert collect_sorted_rows(gaps_df, *columns) == [
        ("a", 160, None, None, None, None, None),
        ("a", 200, 0.25, 0.25, 1, 3, 2),
        ("b", 200, None, None, 1, 1, 0),
        ("c", 10, None, None, 3, 1, -2),
        ("d", 1, None, None, None, None, None),
        ("d", 900, None, None, None, None, None),
    ]


def test_market_forecast_extrapolates_exponential_trend_and_seasonality(spark):
    def market_size(month_number):
        return 2 ** (month_number / 12) * (4096 if month_number % 12 == 0 else 1)

    rows = [("RPG", month(n), market_size(n)) for n in range(-11, 15) if n != 3]
    rows += [("RPG", month(15), 1e9), ("RPG", month(3), 0.0)]
    rows += [("Too short", month(n), 1.0) for n in range(-8, 15)]
    rows += [("No June", month(n), 1.0) for n in range(-30, 15) if n % 12 != 6]
    revenue_df = model_rows(spark, "category month genre_tam_usd", rows, country="VN")
    forecast_rows = sorted(
        forecasts.forecast_market_size(revenue_df, month(14)).collect()
    )
    assert [row[:4] for row in forecast_rows] == [
        ("RPG", "VN", month(n), 25) for n in range(15, 27)
    ]
    for month_number, row in enumerate(forecast_rows, start=15):
        assert row[4:] == pytest.approx(
            (2, 2048 if month_number == 24 else 0.5, market_size(month_number))
        )
    assert math.prod(row.seasonal_index for row in forecast_rows) == pytest.approx(1)


def test_restated_revenue_uses_classification_as_of_month_end(spark):
    file_rows = [
        (1, datetime(2025, 2, 28, 23, tzinfo=UTC)),
        (2, datetime(2025, 2, 28, 1, tzinfo=UTC)),
    ]
    files_df = model_rows(
        spark, "file_id landed_at", [*file_rows, (3, datetime(2025, 3, 9, tzinfo=UTC))]
    )
    change_rows = [
        (1, "Card", "Word"),
        (2, "Other", "Puzzle"),
        (3, "Puzzle", "RPG"),
        (3, None, "Ignored"),
    ]
    changes_df = model_rows(
        spark, "file_id genre_from genre_to", change_rows, unified_id="u"
    )
    rows = [
        ("a", month(1), 1),
        ("a", month(2), 20),
        ("a", month(3), 300),
        ("b", month(1), 4000),
    ]
    monthly_df = model_rows(
        spark,
        "app_id month revenue_cents",
        [*rows, ("a", month(4), -1)],
        **DEFAULT_DIMENSIONS,
    )
    categories_df = model_rows(
        spark, "app_id unified_app_id", [("a", "u"), ("b", None)], category="RPG"
    )
    with session_setting(spark, "spark.sql.session.timeZone", "Asia/Singapore"):
        histories_df = reclassification.build_genre_histories(changes_df, files_df)
        result = collect_sorted_rows(
            reclassification.restate_category_revenue(
                monthly_df, categories_df, histories_df
            )
        )
    assert result == [
        ("Card", "VN", month(1), 1, 0, 1, 0),
        ("Puzzle", "VN", month(2), 20, 0, 20, 0),
        ("RPG", "VN", month(1), 4000, 4001, 0, 1),
        ("RPG", "VN", month(2), 0, 20, 0, 20),
        ("RPG", "VN", month(3), 300, 300, 0, 0),
    ]


def test_taxonomy_shifts_count_distinct_apps_and_skip_null_or_unchanged_values(spark):
    rows = [
        ("a", "RPG", "Card"),
        ("a", "RPG", "Card"),
        ("b", "RPG", "Card"),
        ("c", "RPG", None),
    ]
    defaults = {
        "class_from": "Core",
        "class_to": "Core",
        "subgenre_from": "X",
        "subgenre_to": "Y",
    }
    changes_df = model_rows(spark, "unified_id genre_from genre_to", rows, **defaults)
    assert collect_sorted_rows(listings.count_taxonomy_shifts(changes_df)) == [
        ("genre", "RPG", "Card", 2),
        ("subgenre", "X", "Y", 3),
    ]
