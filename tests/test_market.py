"""Tests for market concentration, market share, opportunity grades and data coverage."""

import math
from datetime import date

import pytest

from storegauge.operators import concentration, coverage, scorecards, share
from storegauge.queries.estimates import approx_market_rpd, approx_tracked_apps
from storegauge.queries.statements import get_equivalent_sql
from tests.helpers import (
    make_df,
    given,
    month,
    collect_sorted_rows,
    run_sql,
    sample_rules,
)

MONTHLY_SCHEMA = """app_id string, country string, os string, month date, downloads bigint,
    revenue_cents bigint"""


def test_concentration_tier_boundaries(spark):
    revenues_by_category = {
        "uneven": [50, 30, 20, -9],
        "four": [7] * 4,
        "ten": [7] * 10,
        "twenty": [7] * 20,
    }
    apps = [
        (f"{category}{n:02}", category, cents)
        for category, revenues in revenues_by_category.items()
        for n, cents in enumerate(revenues)
    ]
    concentration_df = concentration.genre_concentration(
        make_df(
            spark,
            MONTHLY_SCHEMA,
            [(app_id, "VN", "ios", month(1), 0, cents) for app_id, _, cents in apps],
        ),
        make_df(
            spark,
            "app_id string, category string, app_name string",
            [(app_id, category, None) for app_id, category, _ in apps],
        ),
    )
    assert collect_sorted_rows(
        concentration_df,
        "top1_app_id",
        "top10_share_pct",
        "hhi_top10",
        "concentration_tier",
    ) == [
        ("four00", 100.0, 0.25, "MEDIUM"),
        ("ten00", 100.0, 0.1, "LOW"),
        ("twenty00", 50.0, 0.025, "LOW"),
        ("uneven00", 100.0, 0.38, "HIGH"),
    ]


def test_revenue_without_publisher_counts_only_toward_total(spark):
    apps = {
        "a": (" Acme ", 20),
        "b": ("ACME", 10),
        "c": ("Zed", 30),
        "d": ("", 35),
        "e": ("Tiny", 5),
    }
    top_publishers_df = concentration.top_publishers(
        make_df(
            spark,
            MONTHLY_SCHEMA,
            [
                (app_id, "VN", "ios", month(1), 1, cents)
                for app_id, (_, cents) in apps.items()
            ],
        ),
        given(
            spark,
            "app_listings",
            *(
                {"app_id": app_id, "publisher_name": publisher}
                for app_id, (publisher, _) in apps.items()
            ),
        ),
        count=2,
    )
    assert collect_sorted_rows(
        top_publishers_df, "publisher_rank", "publisher", "app_count", "share_pct"
    ) == [
        (1, "acme", 2, 30.0),
        (2, "zed", 1, 30.0),
    ]


@pytest.fixture(scope="module")
def shares(spark):
    """Return one game's market shares (raw: 120, 10, 10, 20, 30%), with a gap before the fourth."""
    gross_usd_by_month = {1: 1200.0, 2: 100.0, 3: 100.0, 9: 200.0, 10: 300.0}
    return share.market_share(
        make_df(
            spark,
            """product_code string, market string, month date, product_name string, genre string,
            gross_usd double, configured_rate double, iap_pct_override double""",
            [
                ("K", "Vietnam", month(n), "K", "Rpg", usd, 0.1, 0.0)
                for n, usd in gross_usd_by_month.items()
            ],
        ),
        make_df(
            spark,
            "category string, country string, month date, net_usd double",
            [("RPG", "VN", month(n), 100.0) for n in gross_usd_by_month],
        ),
        given(spark, "market_totals"),
        sample_rules(spark),
    )


def test_share_over_100_percent_is_nulled_after_trend_is_computed(shares):
    assert collect_sorted_rows(
        shares, "month", "share_pct", "trend_3m_pp", "store_share_pct"
    ) == [
        (month(1), None, None, None),
        (month(2), 10.0, None, None),
        (month(3), 10.0, None, None),
        (month(9), 20.0, -100.0, None),
        (month(10), 30.0, 20.0, None),
    ]


@pytest.mark.parametrize(
    ("hhi", "grade"), [(None, "MEDIUM"), (0.1, "HIGH"), (0.6, "LOW")]
)
def test_null_metric_never_yields_high_grade(spark, shares, hhi, grade):
    concentration_df = make_df(
        spark,
        """category string, country string, month date, hhi_top10 double,
        concentration_tier string, tam_growth_3m double""",
        [("RPG", "VN", month(10), hhi, None, 0.2)],
    )
    scorecard_df = scorecards.game_scorecard(
        scorecards.game_grades(shares, concentration_df, sample_rules(spark)),
        given(
            spark, "launch_revenue", {"product_code": "K", "ob_date": date(2025, 1, 31)}
        ),
        make_df(spark, "category string, country string, ltv_usd double", []),
        make_df(
            spark,
            """genre string, market string, period int, revenue_mid_usd double,
            revenue_low_usd double, revenue_high_usd double""",
            [],
        ),
    )
    latest_row = collect_sorted_rows(
        scorecard_df, "months_since_launch", "revenue_trend_3m", "opportunity"
    )[-1]
    assert latest_row == (9, 2.0, grade)


@pytest.mark.parametrize(
    ("last_bulk_day", "gap"),
    [
        (date(2026, 1, 20), [(date(2026, 1, 1), date(2026, 4, 1))]),
        (date(2026, 4, 1), []),
        (None, [(date(2025, 4, 1), date(2026, 3, 31))]),
    ],
)
def test_finds_coverage_gap_after_last_bulk_load(spark, last_bulk_day, gap):
    loads = [("api", date(2026, 4, 1))] + [("file", last_bulk_day)] * bool(
        last_bulk_day
    )
    estimates_df = make_df(spark, "origin string, period_date date", loads)
    assert (
        collect_sorted_rows(
            coverage.find_coverage_gap(estimates_df, today=date(2026, 4, 8))
        )
        == gap
    )


def test_backfill_worklist_splits_by_year_and_skips_completed_requests(spark):
    worklist_df = coverage.build_backfill_worklist(
        given(spark, "app_listings", {"app_id": "a", "unified_app_id": "u"}),
        given(spark, "company_games", {"unified_app_id": "u"}, {"unified_app_id": "u"}),
        given(
            spark,
            "api_responses",
            {"endpoint": "retention", "app_id": "a"},
            {"endpoint": "active_users", "app_id": "a", "http_status": 500},
        ),
        start=date(2023, 11, 1),
        end=date(2024, 2, 29),
    )
    assert collect_sorted_rows(worklist_df, "endpoint", "slice_start", "slice_end") == [
        ("active_users", date(2023, 11, 1), date(2023, 12, 31)),
        ("active_users", date(2024, 1, 1), date(2024, 2, 29)),
    ]


def test_approximate_app_counts_are_within_tolerance(spark, data_root):
    input_dir = data_root / "sf0.1"
    _, exact_rows = run_sql(
        input_dir,
        """SELECT country, strftime(period_date, '%Y') AS year, count(*), count(DISTINCT app_id)
        FROM app_estimates GROUP BY CUBE (country, year) ORDER BY ALL NULLS FIRST""",
    )
    approx_rows = collect_sorted_rows(approx_tracked_apps(spark, str(input_dir)))
    assert approx_rows == [
        (*exact_fields, pytest.approx(app_count, rel=0.05, abs=2))
        for *exact_fields, app_count in exact_rows
    ]


def test_approximate_app_counts_ignore_duplicates_and_row_order(spark):
    log_df = spark.range(30000).selectExpr(
        "string(id) AS app_id",
        "string(int(log2(id + 1))) AS country",
        "DATE '2025-01-01' AS period_date",
    )
    input_dfs = (log_df.coalesce(1), log_df.union(log_df).repartition(7))
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(coverage.approx_count_tracked_apps(df).drop("row_count"))
        for df in input_dfs
    )
    assert baseline_counts == counts_with_duplicates


def test_approximate_quartiles_are_within_one_percent_rank_error(spark, data_root):
    input_dir = data_root / "sf0.1"
    _, exact_rows = run_sql(
        input_dir,
        f"""SELECT sub_genre, country, list(rpd ORDER BY rpd)
        FROM (SELECT sub_genre, country, sum(revenue_cents) / 100 / sum(downloads) AS rpd
              FROM ({get_equivalent_sql("unified_estimates")})
              JOIN ({get_equivalent_sql("app_sub_genres")}) USING (unified_app_id)
              GROUP BY sub_genre, unified_app_id, country, os
              HAVING sum(revenue_cents) > 0 AND sum(downloads) > 0)
        GROUP BY ALL""",
    )
    values_by_group = {
        (sub_genre, country): sorted_values
        for sub_genre, country, sorted_values in exact_rows
    }
    approx_rows = approx_market_rpd(spark, str(input_dir)).collect()
    assert len(approx_rows) == len(values_by_group)
    for sub_genre, country, sample_size, *quartiles in approx_rows:
        sorted_values = values_by_group[sub_genre, country]
        assert sample_size == len(sorted_values)
        for probability, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((probability - 0.01) * sample_size), 1)
            max_rank = min(
                math.ceil((probability + 0.01) * sample_size) + 1, sample_size
            )
            assert sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]
