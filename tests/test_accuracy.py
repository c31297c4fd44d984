"""Tests for estimate accuracy against actuals and derived metrics, using hand-computed cases."""

from datetime import date

from storegauge.operators import (
    accuracy,
    calibration,
    competitors,
    diagnostics,
    forecasts,
    mapping,
    triangulation,
)
from tests.helpers import given, model_rows, month, collect_sorted_rows, sample_rules

GAME_DEFAULTS = {
    "product_code": "K",
    "product_name": "Moon",
    "genre": "RPG",
    "unified_app_id": "u",
    "market": "Vietnam",
    "month": month(1),
}


def test_benchmark_stops_at_cutoff_and_assigns_full_estimate_to_each_game(spark):
    rows = [
        ("K", month(1), 100.0, month(3)),
        ("K", month(2), 100.0, month(3)),
        ("K", month(3), 0.0, month(3)),
        ("K", month(4), 100.0, month(3)),
        ("L", month(1), 220.0, None),
        ("L", month(4), 100.0, None),
    ]
    columns = "product_code month actual_usd benchmark_valid_to"
    actuals_df = model_rows(
        spark, columns, rows, period=0, iap_pct=0.1, **GAME_DEFAULTS
    )
    estimate_rows = [
        (month(1), 110.0),
        (month(2), None),
        (month(3), 5.0),
        (month(4), 114.96),
    ]
    benchmark_df = accuracy.benchmark_accuracy(
        actuals_df,
        model_rows(spark, "month estimate_usd", estimate_rows, **GAME_DEFAULTS),
    )
    assert collect_sorted_rows(
        benchmark_df, "product_code", "month", "variance_pct", "accuracy_tier"
    ) == [
        ("K", month(1), 10, "Accurate"),
        ("K", month(3), None, "Unknown"),
        ("L", month(1), -50, "Unreliable"),
        ("L", month(4), 14.96, "Acceptable"),
    ]


def test_median_calibration_keeps_outliers_and_requires_two_months(spark):
    rows = [("RPG", 10.0), ("RPG", 20.0), ("RPG", 900.0), ("RPG", 0.0), ("rpg", 10.0)]
    rows += [(None, 10.0), ("Unknown", 40.0)]
    benchmark_df = model_rows(
        spark, "genre actual_usd", rows, estimate_usd=10.0, **GAME_DEFAULTS
    )
    assert collect_sorted_rows(calibration.calibration_median(benchmark_df)) == [
        ("RPG", "Vietnam", 2, 31, 3),
        ("Unknown", "Vietnam", 2.5, 2.5, 2),
    ]


def test_rpd_benchmark_uses_primary_country_and_five_to_four_weighting(spark):
    straits_defaults = GAME_DEFAULTS | {"market": "Straits"}
    actual_rows = [("u", 150.0), ("no sub-genre", 150.0), ("no actual", 0.0)]
    benchmark_df = triangulation.rpd_benchmark(
        model_rows(
            spark,
            "unified_app_id actual_usd",
            actual_rows,
            estimate_usd=90.0,
            variance_pct=-40.0,
            **straits_defaults,
        ),
        model_rows(
            spark,
            "unified_app_id unused",
            actual_rows,
            downloads=60,
            **straits_defaults,
        ),
        model_rows(
            spark, "country median_rpd", [("SG", 3.0), ("MY", 50.0)], sub_genre="Idle"
        ),
        model_rows(spark, "unified_app_id", ["u"], sub_genre="Idle"),
        sample_rules(spark),
    )
    columns = (
        "rpd_estimate_usd",
        "rpd_variance_pct",
        "accuracy_tier",
        "best_estimate_usd",
    )
    assert collect_sorted_rows(benchmark_df, *columns) == [
        (None, None, "Unknown", 90),
        (180, 20, "Acceptable", 140),
    ]


def test_triangulation_uses_actuals_of_lowest_product_code(spark):
    dimensions = {"country": "VN", "os": "ios", "market": "Vietnam", "month": month(1)}
    signals_df = model_rows(
        spark,
        "unified_app_id",
        ["u", "x", "z"],
        estimate_usd=150.0,
        synth_usd=80.0,
        **dimensions,
    )
    actual_rows = [("u", "B", 999.0), ("u", "A", 100.0), ("z", "C", 0.0)]
    benchmark_df = model_rows(
        spark, "unified_app_id product_code actual_usd", actual_rows, **GAME_DEFAULTS
    )
    columns = (
        "unified_app_id",
        "actual_usd",
        "estimate_variance_pct",
        "synth_variance_pct",
    )
    assert collect_sorted_rows(
        triangulation.download_triangulation(signals_df, benchmark_df), *columns
    ) == [
        ("u", 100, 50, -20),
        ("x", None, None, None),
        ("z", 0, None, None),
    ]


def test_rank_implied_revenue_uses_rank_tier_median(spark):
    rows = [
        ("a", 1, 100.0),
        ("b", 10, 0.0),
        ("c", 11, 30.0),
        ("d", 50, 10.0),
        ("e", 51, 7.0),
    ]
    rows += [("f", 400, 1.0), ("g", 99, 2.0)]
    ranked_actuals_df = model_rows(
        spark, "unified_app_id best_rank actual_usd", rows, **GAME_DEFAULTS
    )
    ranks_df = ranked_actuals_df.select(
        "unified_app_id", "market", "month", "best_rank"
    )
    implied_df = triangulation.rank_implied_revenue(
        ranked_actuals_df.drop("best_rank"), ranks_df
    )
    assert collect_sorted_rows(
        implied_df, "best_rank", "rank_tier", "rank_estimate_usd"
    ) == [
        *((rank, "top10", 50) for rank in (1, 10)),
        *((rank, "top50", 20) for rank in (11, 50)),
        *((rank, "top100", 2) for rank in (51, 99, 400)),
    ]


def make_graded_months_df(spark):
    rows = [
        ("Moon", "Vietnam", -90.0, "Unreliable"),
        ("Moon", "Vietnam", 70.0, "Unreliable"),
        ("Moon", "Vietnam", 5.0, "Accurate"),
        ("Moon", "Straits", 60.0, "Unreliable"),
        (None, "Straits", 61.0, "Unreliable"),
        (None, "Straits", None, "Unknown"),
    ]
    columns = "product_name market variance_pct accuracy_tier"
    return model_rows(
        spark, columns, rows, estimate_usd=1.0, actual_usd=1.0, **GAME_DEFAULTS
    )


def test_game_is_flagged_above_sixty_percent_error_and_suspect_if_never_accurate(spark):
    flagged_df = diagnostics.high_variance_games(make_graded_months_df(spark)).drop(
        "genre", "unified_app_id"
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, "Straits", 2, 0, 1, 61, 61, True),
        ("Moon", "Vietnam", 3, 1, 2, 5, 70, False),
    ]


def test_drilldown_aggregates_title_across_markets_without_duplicating_months(spark):
    app_names_df = model_rows(
        spark, "app_name", [("moon",), (None,), ("Zed",)], unified_app_id="u"
    )
    columns = (
        "app_name",
        "months",
        "unreliable_months",
        "min_variance_pct",
        "max_variance_pct",
    )
    result = collect_sorted_rows(
        diagnostics.game_drilldown(make_graded_months_df(spark), app_names_df), *columns
    )
    assert result == [("Zed", 2, 1, 61, 61)] * 2 + [("Zed", 4, 3, -90, 70)] * 4


def test_method_accuracy_includes_only_graded_months(spark):
    summary_df = accuracy.summarize_method_accuracy(
        {"vendor": make_graded_months_df(spark)}
    )
    columns = (
        "market",
        "sample_size",
        "median_bias_pct",
        "median_error_pct",
        "unreliable_pct",
    )
    assert collect_sorted_rows(summary_df, *columns, "accurate_pct") == [
        ("Straits", 2, 60.5, 60.5, 100, 0),
        ("Vietnam", 3, 5, 70, 66.6666667, 33.3333333),
    ]


def test_target_thresholds_are_exclusive(spark):
    tiers = ["Accurate", "Acceptable", "Unknown", "Unreliable", "Unreliable"]
    rows = [("reached", tier, 30.0) for tier in tiers] + [
        ("passed", tier, 29.0) for tier in tiers[:4]
    ]
    graded_df = model_rows(
        spark, "stage accuracy_tier error_pct", rows, **GAME_DEFAULTS
    )
    assert collect_sorted_rows(
        accuracy.summarize_target_progress(graded_df, ["empty", "reached", "passed"])
    ) == [
        (0, "empty", 0, 0, None, None, None, 0),
        (1, "reached", 5, 1, 20, 40, 30, 0),
        (2, "passed", 4, 1, 25, 25, 29, 3),
    ]


def test_mapping_coverage_is_weighted_by_gross_revenue(spark):
    mapping_rows = [("K", "u"), ("L", ""), ("M", None)]
    games_df = model_rows(
        spark, "product_code unified_app_id", mapping_rows, market="Vietnam"
    )
    gross_rows = [("K", 10.0), ("K", 20.0), ("L", 90.0)]
    actuals_df = model_rows(
        spark, "product_code gross_usd", gross_rows, market="Vietnam"
    )
    assert collect_sorted_rows(mapping.mapping_coverage(games_df, actuals_df)) == [
        ("Vietnam", 3, 1, 1, 120, 25)
    ]


def test_backtest_trains_only_on_months_completed_before_cutoff(spark):
    launches = [
        {"product_code": "old", "ob_date": month(1, 2024), "m0": 100, "m1": 50},
        {"product_code": "recent", "ob_date": date(2024, 12, 5), "m0": 300, "m1": 9999},
        {"product_code": "new", "ob_date": month(1), "m0": 100, "m1": 100, "m2": 100},
    ]
    games = [
        {"product_code": launch["product_code"], "genre": "RPG"} for launch in launches
    ]
    backtest_df = forecasts.backtest_forecast(
        given(spark, "launch_revenue", *launches),
        given(spark, "company_games", *games),
        month(1),
    )
    # The curve predicts 200 and 50, so the errors are +100% and -50%.
    assert collect_sorted_rows(backtest_df) == [("RPG", "Vietnam", 2, 25, 75)]


def test_competitor_revenue_uses_sample_weighted_category_factor(spark):
    dimensions = {"market": "Vietnam", "month": month(1)}
    estimate_rows = [("rival", 10.0), ("unlisted", 10.0), ("u", 10.0), ("free", None)]
    competitors_df = competitors.competitor_estimates(
        model_rows(spark, "unified_app_id estimate_usd", estimate_rows, **dimensions),
        given(spark, "company_games", {"unified_app_id": "u", "market": "Straits"}, {}),
        model_rows(spark, "unified_app_id genre", [("rival", "RPG")]),
    )
    factor_rows = [("RPG", 1.0, 2), (" rpg", 5.0, 6), ("Unknown", 99.0, 9)]
    factors_df = model_rows(
        spark, "genre calibration_factor sample_size", factor_rows, market="Vietnam"
    )
    calibrated_df = competitors.competitor_revenue(
        competitors_df, factors_df, sample_rules(spark)
    )
    assert collect_sorted_rows(calibrated_df.drop("market", "month")) == [
        ("rival", "RPG", 10, 4, 8, 40),
        ("unlisted", None, 10, 1, 0, 10),
    ]


def test_launch_window_requires_four_months_of_estimate_coverage(spark):
    launch_dates = [
        ("K", date(2025, 1, 20)),
        ("K", month(6)),
        ("late", month(2)),
        ("early", month(12, 2021)),
    ]
    actual_rows = [
        (code, month(n), 10.0**n)
        for code in ("K", "late", "early")
        for n in (1, 4, 5, -35)
    ]
    own_launches_df = competitors.own_launches(
        model_rows(
            spark, "product_code month actual_usd", actual_rows, **GAME_DEFAULTS
        ),
        model_rows(spark, "product_code ob_date", launch_dates, market="Vietnam"),
        sample_rules(spark),
        last_month=month(4),
    )
    assert collect_sorted_rows(own_launches_df) == [
        ("K", "Vietnam", "RPG", month(1), 10_010)
    ]


def test_beaten_pct_counts_only_competitors_with_strictly_lower_revenue(spark):
    launches = [
        ("K", "RPG", 20.0),
        ("L", "RPG", 0.0),
        ("M", "Card", 5.0),
        ("N", None, 5.0),
    ]
    own_launches_df = model_rows(
        spark,
        "product_code category launch_usd",
        launches,
        market="Vietnam",
        launch_month=month(1),
    )
    competitor_rows = [("RPG", usd) for usd in (10.0, 10.0, 20.0, 90.0)] + [(None, 1.0)]
    competitors_df = model_rows(
        spark, "category launch_usd", competitor_rows, market="Vietnam"
    )
    benchmark_df = competitors.launch_benchmark(own_launches_df, competitors_df)
    assert collect_sorted_rows(
        benchmark_df, "product_code", "rivals", "rival_median_usd", "beaten_pct"
    ) == [
        ("K", 4, 15, 50),
        ("L", 4, 15, 0),
        ("M", 0, None, None),
        ("N", 0, None, None),
    ]
