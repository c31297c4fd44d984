"""Boundary tests for grades, alerts and portfolio views, using hand-computed expected values."""

import pytest

from storegauge.operators import concentration, retention, scorecards, share
from tests.helpers import given, model_rows, month, collect_sorted_rows, sample_rules

DEFAULT_DIMENSIONS = {"country": "VN", "os": "ios"}


@pytest.fixture(scope="module")
def curve(spark):
    cohorts = [(0, 30.0, 1), (0, 50.0, 99), (1, 20.0, 1), (3, 10.0, 1)]
    cohorts_df = model_rows(
        spark,
        "period retention_pct cohort_size",
        cohorts,
        category="RPG",
        **DEFAULT_DIMENSIONS,
    )
    return retention.retention_curve(cohorts_df)


def test_retention_curve_weights_cohorts_equally(curve):
    assert collect_sorted_rows(
        curve, "period", "retention_pct", "retention_rate", "cohorts"
    ) == [
        (0, 40, 0.4, 2),
        (1, 20, 0.2, 1),
        (3, 10, 0.1, 1),
    ]


def test_ltv_pools_apps_with_positive_revenue_and_accumulates_over_retention_curve(
    spark, curve
):
    revenues = [("a", 10_000), ("b", 50_000), ("refunded", -1), ("no users", 777)]
    user_counts = [
        ("a", "month", 80),
        ("a", "day", 5),
        ("b", "month", 20),
        ("refunded", "month", 9),
    ]
    ltv_df = retention.ltv_from_active_users(
        model_rows(
            spark,
            "app_id revenue_cents",
            revenues,
            month=month(1),
            **DEFAULT_DIMENSIONS,
        ),
        model_rows(
            spark,
            "app_id time_period active_users",
            user_counts,
            period_date=month(1),
            **DEFAULT_DIMENSIONS,
        ),
        given(
            spark,
            "app_listings",
            *({"app_id": app, "category_id": "RPG"} for app, _ in revenues),
        ),
        curve,
    )
    assert collect_sorted_rows(ltv_df, "period", "arpdau", "ltv_usd") == [
        (0, 0.2, 2.4),
        (1, 0.2, 3.6),
        (3, 0.2, 4.2),
    ]


def test_signals_use_top_ten_revenue_and_latest_rating_per_app(spark):
    revenues = [(str(dollars), dollars * 100) for dollars in range(1, 13)]
    dimensions = {"country": "VN", "period_date": month(1)}
    ratings = [
        ("1", 1, 1.0),
        ("1", 2, 5.0),
        ("2", 3, 4.0),
        ("3", 4, 2.0),
        ("3", 5, None),
    ]
    signals_df = scorecards.category_app_signals(
        model_rows(
            spark,
            "app_id revenue_cents",
            revenues,
            month=month(1),
            **DEFAULT_DIMENSIONS,
        ),
        given(
            spark,
            "app_listings",
            *({"app_id": app, "category_id": "RPG"} for app, _ in revenues),
        ),
        model_rows(spark, "app_id response_id rating_avg", ratings, **dimensions),
        model_rows(spark, "app_id", ["1", "1", "9", "x"], **dimensions),
    )
    assert collect_sorted_rows(
        signals_df, "top10_revenue_usd", "avg_rating", "num_advertisers"
    ) == [(75, 4.5, 2)]


def test_monthly_grade_depends_on_revenue_share_and_arpdau(spark, curve):
    # Each case: (revenue in cents out of a store total of 1,000, ARPDAU, grade). Median ARPDAU is 2.
    cases = {
        "RPG": (101, 3.0, "HIGH"),
        "nearly half": (499, 3.0, "HIGH"),
        "a tenth": (100, 3.0, "MEDIUM"),
        "half": (500, 3.0, "MEDIUM"),
        "median value": (300, 2.0, "MEDIUM"),
        "two percent": (20, 1.0, "MEDIUM"),
        "niche": (19, 1.0, "LOW"),
        "large": (707, 1.0, "MEDIUM"),
        "dominant": (708, 1.0, "LOW"),
    }
    rows = [("genre", name, case[0]) for name, case in cases.items()]
    rows += [("store", "1", 400), ("store", "2", 600)]
    totals_df = model_rows(
        spark,
        "kind category_id revenue_cents",
        rows,
        period_date=month(1),
        granularity="monthly",
        **DEFAULT_DIMENSIONS,
    )
    ltv_rows = [
        (name, case[1], n, n + 0.5) for name, case in cases.items() for n in (0, 1, 3)
    ]
    ltv_df = model_rows(
        spark, "category arpdau period ltv_usd", ltv_rows, **DEFAULT_DIMENSIONS
    )
    signals_df = model_rows(
        spark,
        "month top10_revenue_usd avg_rating num_advertisers",
        [(month(1), 9.0, 4.0, 2), (month(2), 0.0, 0.0, 0)],
        category="RPG",
        **DEFAULT_DIMENSIONS,
    )
    scorecard_rows = collect_sorted_rows(
        scorecards.genre_scorecard_month(totals_df, signals_df, ltv_df, curve, month(1))
    )
    assert {row[0]: row[-1] for row in scorecard_rows} == {
        name: case[2] for name, case in cases.items()
    }
    assert scorecard_rows[0][4:-1] == (
        10,
        1.01,
        0.101,
        0.010201,
        9,
        4,
        2,
        3,
        1.5,
        3.5,
        40,
        20,
    )


def test_category_grade_depends_on_growth_concentration_and_ltv(spark, curve):
    # Each case: (TAM three rows after a baseline of 1,000, HHI, LTV, grade). Median LTV is 2.
    cases = {
        "RPG": (1101.0, 0.249, 3.0, "HIGH"),
        "ten percent up": (1100.0, 0.1, 3.0, "MEDIUM"),
        "concentrated": (2000.0, 0.25, 3.0, "MEDIUM"),
        "median value": (2000.0, 0.1, 2.0, "MEDIUM"),
        "five percent down": (950.0, 0.5, 1.0, "MEDIUM"),
        "shrinking": (949.0, 0.1, 1.0, "LOW"),
        "dominated": (2000.0, 0.501, 1.0, "LOW"),
    }
    tam_rows = [
        (name, month(month_num), usd, hhi)
        for name, (latest_tam, hhi, *_) in cases.items()
        for month_num, usd in ((1, 1000.0), (2, 1.0), (3, 1.0), (9, latest_tam))
    ]
    ltv_rows = [
        (name, os, period, case[2] * factor / divisor)
        for name, case in cases.items()
        for os, factor in (("ios", 1.5), ("android", 0.5))
        for period, divisor in ((0, 4), (1, 2), (3, 1))
    ]
    scorecard_df = scorecards.genre_scorecard(
        model_rows(
            spark,
            "category month genre_tam_usd hhi_top10",
            tam_rows,
            country="VN",
            concentration_tier="?",
        ),
        model_rows(
            spark, "revenue_cents", [(1_101_000,), (-5,)], country="VN", month=month(9)
        ),
        model_rows(
            spark, "category os period ltv_usd", ltv_rows, country="VN", median_rpd=7.0
        ),
        curve,
    )
    latest_rows = [
        row for row in collect_sorted_rows(scorecard_df) if row[2] == month(9)
    ]
    assert {row[0]: row[-1] for row in latest_rows} == {
        name: case[3] for name, case in cases.items()
    }
    assert latest_rows[0][3:-1] == (
        11_010,
        1101,
        0.1,
        0.101,
        0.249,
        "?",
        7,
        1.5,
        3,
        40,
        20,
    )


def test_launch_scoring_uses_first_twelve_months_and_context_country(spark):
    periods = [(genre, period) for genre in ("RPG", "Other") for period in (0, 11, 12)]
    forecast_df = model_rows(
        spark,
        "genre period",
        periods,
        market="Vietnam",
        revenue_mid_usd=10.0,
        revenue_low_usd=4.0,
    )
    grades = [("VN", grade) for grade in ("HIGH", "HIGH", "MEDIUM", "LOW")] + [
        ("SG", "LOW")
    ]
    genres_df = model_rows(spark, "country opportunity", grades, category="RPG")
    assert collect_sorted_rows(
        scorecards.launch_scoring(forecast_df, genres_df, sample_rules(spark))
    ) == [
        ("Other", "Vietnam", 2, 20, 8, None, "VN", None),
        ("RPG", "Vietnam", 2, 20, 8, "RPG", "VN", 0.25),
    ]


def test_breakout_requires_share_gain_over_ten_points_since_previous_calendar_month(
    spark,
):
    leaders = [
        (1, "a", 20.0),
        (2, "a", 30.0),
        (3, "b", 40.5),
        (4, "b", 60.0),
        (6, "c", 99.0),
    ]
    leaders_df = model_rows(
        spark,
        "month top1_app_id top1_share_pct",
        [(month(month_num), *leader) for month_num, *leader in leaders],
        category="RPG",
        country="VN",
        top1_app_name="Name",
    )
    assert collect_sorted_rows(
        concentration.breakout_alerts(leaders_df), "month", "jump_pp", "is_new_leader"
    ) == [
        (month(3), 10.5, True),
        (month(4), 19.5, False),
    ]


def test_growing_markets_are_ranked_fragmented_first_then_by_size(spark):
    markets = [
        ("RPG", "VN", "HIGH", 900.0),
        ("RPG", "US", "LOW", 110.0),
        ("Card", "VN", "MEDIUM", 200.0),
    ]
    tam_rows = [
        (*market, month(month_num), latest_tam if month_num == 4 else 100.0)
        for *market, latest_tam in [*markets, ("Flat", "VN", "LOW", 100.0)]
        for month_num in (1, 2, 3, 4)
    ]
    games = [(" rpg", month(4)), ("RPG", month(4)), ("RPG", month(3))]
    ranked_df = concentration.expansion_markets(
        model_rows(
            spark,
            "category country concentration_tier month genre_tam_usd",
            tam_rows,
            hhi_top10=0.0,
        ),
        model_rows(spark, "genre month", games, market="Vietnam"),
        sample_rules(spark),
    )
    assert collect_sorted_rows(
        ranked_df, "expansion_rank", "category", "market", "tam_growth_3m", "own_games"
    ) == [
        (1, "RPG", None, 0.1, 0),
        (2, "RPG", "Vietnam", 8, 2),
        (3, "Card", "Vietnam", 1, 0),
    ]


def test_portfolio_share_can_exceed_100_pct_and_ties_break_by_lowest_product_code(
    spark,
):
    rows = [("K", month(n), 10.0, 10.0) for n in (1, 2, 3)]
    rows += [
        ("L", month(7), 60.0, 60.0),
        ("K", month(7), 60.0, None),
        ("A", month(7), 5.0, 5.0),
    ]
    defaults = {
        "genre": "RPG",
        "market": "Vietnam",
        "product_name": "Moon",
        "gross_usd": 200.0,
    }
    shares_df = model_rows(
        spark,
        "product_code month iap_usd share_pct",
        rows,
        category_usd=100.0,
        **defaults,
    )
    columns = (
        "game_count",
        "gross_usd",
        "portfolio_share_pct",
        "top_game_code",
        "top_game_share_pct",
    )
    assert collect_sorted_rows(
        share.portfolio_summary(shares_df), *columns, "trend_3m_pp"
    ) == [
        *[(1, 200, 10, "K", 10, None)] * 3,
        (3, 600, 125, "K", None, 115),
    ]


def test_game_stance_depends_on_share_trend_and_market_growth(spark):
    # Each case: (share trend, category revenue in the game's first month, and in its fourth).
    cases = {
        "invest": (1.0, 100.0, 150.0),
        "ride": (1.0, 100.0, 100.0),
        "act": (0.0, 100.0, 101.0),
        "review": (-1.0, 100.0, 50.0),
        "unknown": (1.0, -100.0, 50.0),
    }
    rows = [
        (name, month(month_num), trend, last_usd if month_num == 4 else first_usd)
        for name, (trend, first_usd, last_usd) in cases.items()
        for month_num in (1, 2, 3, 4)
    ]
    defaults = {"market": "Vietnam", "gross_usd": 7.0, "store_share_pct": 0.0}
    shares_df = model_rows(
        spark, "product_code month trend_3m_pp category_usd", rows, **defaults
    )
    actual_rows = collect_sorted_rows(
        share.portfolio_rebalancing(shares_df),
        "product_code",
        "stance",
        "gross_weight_pct",
    )
    assert actual_rows == [(name, name, 20) for name in sorted(cases)]
