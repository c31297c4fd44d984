"""Tests for report sheets and data quality checks, using hand-computed expected values."""

from decimal import Decimal

import pytest

from storegauge.operators import reports
from storegauge.plans.report_pack import SHEETS
from tests.helpers import model_rows, month, collect_sorted_rows

# Maps each expected display value of 1.234567 to the columns formatted that way.
ROUNDED_COLUMNS = {
    "1": """avg_gross_usd gross_usd iap_usd category_usd genre_tam_usd tam_usd forecast_mid_usd
        revenue_mid_usd revenue_low_usd revenue_high_usd""",
    "1.2": """avg_growth_pct top1_share_pct top5_share_pct top10_share_pct d1_retention
        d30_retention mapped_pct""",
    "1.23": "avg_share_pct share_pct trend_3m_pp portfolio_share_pct top_game_share_pct",
    "1.2346": "avg_hhi store_share_pct hhi_top10 ltv_30 ltv_90 calibration_factor",
    "123.5": "revenue_trend_3m tam_growth_3m",
    "123.46": "revenue_share",
}
MONTH_GROSS_DESC_CASE = (
    "month gross_usd",
    [(month(2), 9.0), (month(2), 1.0), (month(1), 50.0)],
)
COUNTRY_CATEGORY_MONTH_CASE = (
    "country category month",
    [
        ("SG", "RPG", month(1)),
        ("VN", "Card", month(1)),
        ("VN", "RPG", month(3)),
        ("VN", "RPG", month(2)),
    ],
)
SORT_ORDER_CASES = {
    "executive": (
        "avg_gross_usd product_name",
        [(9.0, "Zed"), (1.0, "Moon"), (None, "Ace")],
    ),
    "games": MONTH_GROSS_DESC_CASE,
    "market_share": MONTH_GROSS_DESC_CASE,
    "genres": COUNTRY_CATEGORY_MONTH_CASE,
    "concentration": COUNTRY_CATEGORY_MONTH_CASE,
    "forecast": (
        "genre market period",
        [("A", "Z", 5), ("B", "X", 3), ("B", "Y", 1), ("B", "Y", 2)],
    ),
    "portfolio": (
        "genre market month",
        [
            ("A", "Z", month(1)),
            ("B", "X", month(1)),
            ("B", "Y", month(3)),
            ("B", "Y", month(2)),
        ],
    ),
}


def shown(spark, name, columns, rows):
    """Build the formatted sheet from the given model rows, filling other columns with 1.234567."""
    sheet = SHEETS[name]
    defaults = dict.fromkeys([*sheet.columns.split(), "product_code"], 1.234567)
    return sheet.shown(
        sheet.rows({sheet.model: model_rows(spark, columns, rows, **defaults)})
    )


@pytest.mark.parametrize("name", SHEETS)
def test_rounding(spark, name):
    expected = {
        column: Decimal(text)
        for text, columns in ROUNDED_COLUMNS.items()
        for column in columns.split()
    }
    sheet_df = shown(spark, name, "country month", [("VN", month(1))])
    (row,) = sheet_df.drop("country", "month").collect()
    assert row.asDict() == {
        column: expected.get(column, 1.234567) for column in row.asDict()
    }


@pytest.mark.parametrize("name", SORT_ORDER_CASES)
def test_sort_order(spark, name):
    columns, rows = SORT_ORDER_CASES[name]
    actual_rows = (
        shown(spark, name, columns, reversed(rows)).select(*columns.split()).collect()
    )
    assert list(map(tuple, actual_rows)) == rows


@pytest.mark.parametrize(
    ("name", "first_month", "countries"),
    [
        ("games", 14, 9),
        ("genres", 8, 8),
        ("concentration", 14, 8),
        ("market_share", 1, 9),
        ("portfolio", 1, 9),
    ],
)
def test_lookback_window_ends_at_latest_month_across_countries(
    spark, name, first_month, countries
):
    country_codes = ["VN", "TH", "PH", "ID", "SG", "MY", "TW", "HK", "US"]
    rows = [
        (country, month(month_num))
        for country in country_codes
        for month_num in range(1, 20)
    ]
    sheet_df = shown(spark, name, "country month", [*rows, ("US", month(20))])
    assert collect_sorted_rows(sheet_df.groupBy("month").count())[0] == (
        month(first_month),
        countries,
    )


def test_executive_summary_ignores_nulls_and_reports_highest_concentration(spark):
    rows = [
        ("Moon", "HIGH", 10.0, 1.0, 0.1, 0.5, "MEDIUM"),
        ("Moon", "LOW", 30.0, None, 0.3, 0.0, "LOW"),
        (None, "MEDIUM", 5.0, None, None, None, None),
    ]
    columns = """product_name opportunity gross_usd share_pct hhi_top10 tam_growth_3m
        concentration_tier"""
    summary_df = reports.executive_summary(
        model_rows(spark, columns, rows, market="Vietnam", genre="RPG")
    )
    assert collect_sorted_rows(summary_df.drop("market", "genre")) == [
        (None, 0, 5, None, None, None, None),
        ("Moon", 1, 20, 1, 0.2, 25, "MEDIUM"),
    ]


def test_data_quality_counts_missing_shares_by_cause(spark):
    games_df = model_rows(spark, "unified_app_id", [("u",), ("",), (None,), (None,)])
    shares_df = model_rows(
        spark, "share_pct category_usd", [(1.0, 9.0), *[(None, None)] * 2, (None, 0.0)]
    )
    revenue_df = model_rows(
        spark, "period_date revenue_cents", [(month(1), 1), (month(2), 0)]
    )
    assert collect_sorted_rows(
        reports.data_quality(
            games_df, shares_df, revenue_df, {"model_rows": revenue_df}
        )
    ) == [(4, 1, 25, 4, 1, 2, 1, month(1), 2)]
