"""Tests for launch survival, time series gaps and the growth bridge, using hand-computed cases."""

import random
from datetime import date, timedelta
from itertools import groupby

from storegauge.operators import histories
from storegauge.operators.survival import launch_survival
from storegauge.plans import analytics
from tests.helpers import (
    SAMPLE_RULES,
    assert_same_rows,
    given,
    model_rows,
    month,
    collect_sorted_rows,
    create_workspace,
)


def test_survival_censors_recent_launches_and_ignores_temporary_revenue_gaps(spark):
    launches = {
        "dies at once": (month(1), [10, 0, -1, None]),
        "dies later": (date(2025, 1, 31), [20, 30, 0, 0]),
        "pauses": (month(1), [30, 0, 0, 50]),
        "young": (month(3), [40, 10, 0, 999]),
        "never earned": (month(1), [0, 0, 0, 0, 999]),
        "not launched yet": (month(5), [999]),
        "undated": (None, [999]),
        "no genre": (month(1), [999]),
    }
    revenue_rows = (
        {"product_code": code, "ob_date": launch_date}
        | {f"m{n}": usd for n, usd in enumerate(monthly_usd)}
        for code, (launch_date, monthly_usd) in launches.items()
    )
    game_rows = (
        {"product_code": code, "genre": None if code == "no genre" else "RPG"}
        for code in launches
    )
    survival_df = launch_survival(
        given(spark, "launch_revenue", *revenue_rows),
        given(spark, "company_games", *game_rows),
        month(4),
    )
    assert collect_sorted_rows(survival_df.drop("genre", "market")) == [
        (0, 4, 0, 1, 25, 25),
        (1, 4, 1, 0.75, 20, 15),
        (2, 2, 1, 0.375, 0, 0),
        (3, 1, 0, 0.375, 50, 18.75),
    ]


def test_estimate_gaps_match_reference_implementation(spark):
    rng = random.Random(9)
    months_by_app = {
        str(app_id): set(rng.sample(range(1, 30), rng.randint(1, 20)))
        for app_id in range(40)
    }
    rows = [
        (app_id, month(month_number).replace(day=day), month_number - 5)
        for app_id, month_numbers in months_by_app.items()
        for month_number in month_numbers
        for day in (1, 15)
    ]
    expected = []
    for app_id, month_numbers in months_by_app.items():
        for is_present, run in groupby(
            range(min(month_numbers), max(month_numbers)), month_numbers.__contains__
        ):
            if not is_present:
                gap_start, *rest = run
                next_present = gap_start + len(rest) + 1
                gap_dates = month(gap_start), month(next_present) - timedelta(days=1)
                adjacent_cents = 2 * (gap_start - 6), 2 * (next_present - 5)
                expected.append(
                    (
                        app_id,
                        "VN",
                        "ios",
                        *gap_dates,
                        next_present - gap_start,
                        *adjacent_cents,
                        app_id == "7",
                    )
                )
    listing = {"country": "VN", "os": "ios"}
    gaps_df = histories.estimate_gaps(
        model_rows(spark, "app_id month revenue_cents", rows, **listing),
        model_rows(spark, "app_id", [("7",)], **listing),
    )
    assert_same_rows(collect_sorted_rows(gaps_df), expected)


def test_growth_bridge_reconciles_month_over_month_change(spark):
    cents_by_app = {
        "steady": [100, 130, 120],
        "returns": [50, -5, 70],
        "new": [0, 40, 0],
    }
    rows = [
        (app_id, month(n), cents)
        for app_id in cents_by_app
        for n, cents in enumerate(cents_by_app[app_id], 1)
    ]
    rows += [("alone", month(1), 9), ("uncategorized", month(4), 1)]
    categories = [*((app_id, "RPG") for app_id in cents_by_app), ("alone", "Card")]
    flows_df = histories.revenue_flows(
        model_rows(spark, "app_id month revenue_cents", rows, country="VN"),
        model_rows(spark, "app_id category", categories),
    )
    assert collect_sorted_rows(
        histories.category_growth_bridge(flows_df).drop("country")
    ) == [
        ("Card", month(2), 9, 0, 0, 0, 0, 9, 0, 0, 1),
        ("RPG", month(2), 150, 40, 0, 30, 0, 50, 170, 1, 1),
        ("RPG", month(3), 170, 0, 70, 0, 10, 40, 190, 0, 1),
    ]


def test_forecast_overwrites_only_rows_with_matching_labels(spark, tmp_path):
    workspace = create_workspace(
        spark,
        tmp_path,
        company_games=[{"product_code": "P"}],
        launch_revenue=[{"product_code": "P", "m0": 10, "m1": 8, "m2": 6}],
        rule_sets=SAMPLE_RULES,
    )
    analytics.run_mean_forecast(workspace, 3, "RPG", "ios", month(6))
    analytics.run_mean_forecast(workspace, 2, "Card", "ios", month(6))
    stored_df = analytics.run_mean_forecast(workspace, 1, "RPG", "ios", month(6))
    assert collect_sorted_rows(
        stored_df, "genre", "os", "forecast_month", "period", "revenue_mid_usd"
    ) == [
        ("Card", "ios", month(6), 0, 10),
        ("Card", "ios", month(6), 1, 8),
        ("RPG", "ios", month(6), 0, 10),
    ]
