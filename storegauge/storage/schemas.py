"""Table schemas for the store's four layers: raw, dim, fact and analytics."""

from dataclasses import replace

from storegauge.storage.table import TableSpec

LAUNCH_MONTHS = tuple(f"m{period}" for period in range(37))

_LISTING_DDL = "app_id string not null, country string not null, os string not null"
_GAME_MONTH_DDL = (
    "product_code string not null, market string not null, month date not null"
)
_APP_MONTH_DDL = (
    "unified_app_id string not null, country string not null, os string not null, "
    "month date not null"
)
_SEGMENT_DDL = "category string not null, country string not null, os string not null"
_CATEGORY_MONTH_DDL = (
    "category string not null, country string not null, month date not null"
)

# ``response_id`` identifies a row's source API response and is null for rows from other sources.
# ``entry_id`` is also nullable: a staged catalog may repeat an app, but a dump lists it only once.
_INGESTED_TABLES = (
    TableSpec(
        "raw",
        "app_catalog",
        """unified_app_id string, app_name string, genre string, sub_genre string, theme string,
        art_style string, entry_id bigint""",
        key=("unified_app_id", "entry_id"),
        bucket_column="unified_app_id",
    ),
    TableSpec(
        "raw",
        "bulk_coverage",
        "origin string not null, period_date date not null",
        key=("origin",),
    ),
    TableSpec(
        "dim",
        "app_listings",
        f"""{_LISTING_DDL}, unified_app_id string, app_name string, publisher_name string,
        publisher_id string, category_id string, release_date date, icon_url string,
        price double, rating double, ratings_count bigint, response_id bigint""",
        key=("app_id", "country", "os"),
        bucket_column="app_id",
    ),
    TableSpec(
        "dim",
        "company_games",
        """game_id bigint not null, product_code string not null, product_name string,
        market string, primary_country string, unified_app_id string, genre string,
        iap_pct_override double, benchmark_valid_to date""",
        key=("game_id",),
    ),
    TableSpec(
        "dim",
        "taxonomy_changes",
        """file_id bigint not null, unified_id string not null, changelog_source string not null,
        unified_name string, class_from string, class_to string, genre_from string,
        genre_to string, subgenre_from string, subgenre_to string""",
        key=("file_id", "unified_id"),
    ),
    TableSpec(
        "fact",
        "app_estimates",
        f"""{_LISTING_DDL}, period_date date not null, granularity string not null,
        downloads bigint not null, revenue_cents bigint not null, origin string not null,
        load_id bigint, response_id bigint""",
        key=("app_id", "country", "os", "period_date", "granularity"),
        partition_date="period_date",
    ),
    TableSpec(
        "fact",
        "active_users",
        f"""{_LISTING_DDL}, period_date date not null, time_period string not null,
        active_users bigint not null, response_id bigint""",
        key=("app_id", "country", "os", "period_date", "time_period"),
        partition_date="period_date",
    ),
    TableSpec(
        "fact",
        "app_retention",
        """app_id string not null, os string not null, cohort_date date not null,
        retention_d1 double, retention_d7 double, retention_d30 double, retention_d90 double,
        retention_m1 double, retention_m3 double, response_id bigint""",
        key=("app_id", "os", "cohort_date"),
        partition_date="cohort_date",
    ),
    TableSpec(
        "fact",
        "market_totals",
        """kind string not null, category_id string not null, country string not null,
        os string not null, period_date date not null, granularity string not null,
        category_name string, revenue_cents bigint, downloads bigint, num_apps int,
        response_id bigint""",
        key=("kind", "category_id", "country", "os", "period_date", "granularity"),
    ),
    TableSpec(
        "fact",
        "launch_revenue",
        "product_code string not null, market string not null, ob_date date, grand_total double, "
        + ", ".join(f"{month} double" for month in LAUNCH_MONTHS),
        key=("product_code", "market", "ob_date"),
    ),
    TableSpec(
        "fact",
        "chart_ranks",
        f"""{_LISTING_DDL}, chart_date date not null, chart_type string not null,
        category_id string not null, chart_rank int, response_id bigint""",
        key=("app_id", "country", "os", "chart_date", "chart_type", "category_id"),
        partition_date="chart_date",
    ),
    TableSpec(
        "fact",
        "public_charts",
        """country string not null, chart_date date not null, app_id string not null,
        chart_type string, chart_rank int, app_name string, publisher_name string,
        response_id bigint""",
        key=("country", "chart_date", "app_id"),
        partition_date="chart_date",
    ),
    TableSpec(
        "fact",
        "app_ratings",
        f"""{_LISTING_DDL}, period_date date not null, rating_avg double, ratings_count bigint,
        response_id bigint""",
        key=("app_id", "country", "os", "period_date"),
        partition_date="period_date",
    ),
    TableSpec(
        "fact",
        "ad_activity",
        f"""{_LISTING_DDL}, period_date date not null, network string not null, ad_count int,
        impression_share double, response_id bigint""",
        key=("app_id", "country", "os", "period_date", "network"),
        partition_date="period_date",
    ),
)

_BENCHMARK_TABLES = (
    TableSpec(
        "analytics",
        "mapping_name_mismatches",
        """product_name string, market string, unified_app_id string not null,
        app_id string not null, chart_name string, chart_rank int, chart_country string""",
        key=(
            "product_name",
            "market",
            "unified_app_id",
            "app_id",
            "chart_name",
            "chart_rank",
            "chart_country",
        ),
    ),
    TableSpec(
        "analytics",
        "benchmark_accuracy",
        f"""{_GAME_MONTH_DDL}, product_name string, genre string, unified_app_id string, period int,
        iap_pct double, estimate_usd double, actual_usd double, variance_pct double,
        accuracy_tier string""",
        key=("product_code", "market", "month"),
    ),
    TableSpec(
        "analytics",
        "high_variance_games",
        """product_name string, market string not null, genre string,
        unified_app_id string not null, months bigint, accurate_months bigint,
        unreliable_months bigint, median_variance_pct double, median_abs_variance_pct double,
        likely_bad_mapping boolean""",
        key=("product_name", "market", "genre", "unified_app_id"),
    ),
    TableSpec(
        "analytics",
        "iap_sensitivity",
        """genre_key string not null, market string not null, sample_size bigint,
        current_iap_pct double, implied_iap_pct double, best_multiplier double,
        optimal_iap_pct double, median_abs_variance_pct double, needs_update boolean""",
        key=("genre_key", "market"),
    ),
    TableSpec(
        "analytics",
        "calibration_weighted",
        """genre string not null, market string not null, rank_bucket string not null,
        sample_size bigint, calibration_factor double, interval_low double,
        interval_high double""",
        key=("genre", "market", "rank_bucket"),
    ),
    TableSpec(
        "analytics",
        "rpd_model",
        f"""{_APP_MONTH_DDL}, downloads bigint, revenue_usd double, rpd_usd double,
        cumulative_downloads bigint, cumulative_revenue_usd double, lifetime_rpd_usd double""",
        key=("unified_app_id", "country", "os", "month"),
    ),
    TableSpec(
        "analytics",
        "rpd_benchmark",
        f"""{_GAME_MONTH_DDL}, estimate_usd double, actual_usd double, variance_pct double,
        rpd_estimate_usd double, rpd_variance_pct double, accuracy_tier string,
        best_estimate_usd double""",
        key=("product_code", "market", "month"),
    ),
    TableSpec(
        "analytics",
        "download_triangulation",
        f"""{_APP_MONTH_DDL}, downloads bigint, estimate_usd double, synth_usd double,
        best_estimate_usd double, confidence string, actual_usd double,
        estimate_variance_pct double, synth_variance_pct double""",
        key=("unified_app_id", "country", "os", "month"),
        partition_date="month",
    ),
    TableSpec(
        "analytics",
        "composite_benchmark",
        f"""{_GAME_MONTH_DDL}, genre string, estimate_usd double, actual_usd double,
        calibrated_usd double, download_usd double, rank_estimate_usd double,
        signals_used string, composite_mid_usd double, composite_low_usd double,
        composite_high_usd double, confidence string, variance_pct double,
        accuracy_tier string""",
        key=("product_code", "market", "month"),
    ),
)

_VALUE_TABLES = (
    TableSpec(
        "analytics",
        "cohort_retention",
        f"""{_SEGMENT_DDL}, cohort_month date not null, period int not null, retention_pct double,
        cohort_size bigint""",
        key=("category", "country", "os", "cohort_month", "period"),
    ),
    TableSpec(
        "analytics",
        "ltv_from_active_users",
        f"{_SEGMENT_DDL}, period int not null, arpdau double, retention_pct double, ltv_usd double",
        key=("category", "country", "os", "period"),
    ),
    TableSpec(
        "analytics",
        "ltv_from_rpd",
        f"{_SEGMENT_DDL}, period int not null, median_rpd double, retention_pct double, ltv_usd double",
        key=("category", "country", "os", "period"),
    ),
    TableSpec(
        "analytics",
        "forecast_mean_curve",
        """country string not null, period int not null, volatility double,
        revenue_mid_usd double, revenue_low_usd double, revenue_high_usd double, genre string,
        os string, forecast_month date""",
        key=("country", "genre", "os", "forecast_month", "period"),
    ),
    TableSpec(
        "analytics",
        "forecast_calibrated",
        """genre string not null, market string not null, period int not null,
        forecast_month date, calibration_factor double, band double, revenue_mid_usd double,
        revenue_low_usd double, revenue_high_usd double""",
        key=("genre", "market", "period"),
    ),
)

_MARKET_TABLES = (
    TableSpec(
        "analytics",
        "genre_concentration",
        f"""{_CATEGORY_MONTH_DDL}, genre_tam_usd double, app_count bigint, top1_share_pct double,
        top5_share_pct double, top10_share_pct double, hhi_top10 double,
        concentration_tier string, top1_app_id string, top1_app_name string""",
        key=("category", "country", "month"),
    ),
    TableSpec(
        "analytics",
        "market_share",
        f"""{_GAME_MONTH_DDL}, product_name string, genre string, category string, gross_usd double,
        iap_pct double, iap_usd double, category_usd double, share_pct double, store_usd double,
        store_share_pct double, portfolio_rank int, trend_3m_pp double""",
        key=("product_code", "market", "month"),
    ),
    TableSpec(
        "analytics",
        "portfolio_summary",
        """genre string, market string not null, month date not null, game_count bigint,
        gross_usd double, iap_usd double, category_usd double, portfolio_share_pct double,
        top_game_code string, top_game_name string, top_game_share_pct double,
        trend_3m_pp double""",
        key=("genre", "market", "month"),
    ),
    TableSpec(
        "analytics",
        "genre_scorecard_month",
        f"""{_SEGMENT_DDL}, report_month date not null, tam_usd double, genre_tam_usd double,
        revenue_share double, hhi_score double, top10_revenue_usd double, avg_rating double,
        num_advertisers bigint, arpdau double, ltv_30 double, ltv_90 double,
        d1_retention double, d30_retention double, opportunity string""",
        key=("category", "country", "os", "report_month"),
        partition_date="report_month",
    ),
    TableSpec(
        "analytics",
        "genre_scorecard",
        f"""{_CATEGORY_MONTH_DDL}, tam_usd double, genre_tam_usd double, revenue_share double,
        tam_growth_3m double, hhi_top10 double, concentration_tier string, median_rpd double,
        ltv_30 double, ltv_90 double, d1_retention double, d30_retention double,
        opportunity string""",
        key=("category", "country", "month"),
    ),
    TableSpec(
        "analytics",
        "game_scorecard",
        f"""{_GAME_MONTH_DDL}, product_name string, genre string, gross_usd double, iap_usd double,
        category_usd double, share_pct double, portfolio_rank int, trend_3m_pp double,
        hhi_top10 double, concentration_tier string, tam_growth_3m double, ltv_90_usd double,
        months_since_launch int, forecast_mid_usd double, forecast_low_usd double,
        forecast_high_usd double, revenue_trend_3m double, opportunity string""",
        key=("product_code", "market", "month"),
    ),
)

_STREAMING_TABLES = (
    TableSpec(
        "fact",
        "categorized_estimates",
        f"""{_LISTING_DDL}, month date not null, category string not null, downloads bigint,
        revenue_cents bigint, load_id bigint not null""",
        key=("app_id", "country", "os", "month"),
        partition_date="month",
    ),
    TableSpec(
        "analytics",
        "live_category_revenue",
        f"{_CATEGORY_MONTH_DDL}, revenue_cents bigint, downloads bigint, row_count bigint",
        key=("category", "country", "month"),
    ),
    TableSpec(
        "analytics",
        "chart_careers",
        f"""{_LISTING_DDL}, chart_type string not null, category_id string not null,
        first_date date, last_date date, latest_rank int, best_rank int, best_date date,
        snapshots bigint, top10_snapshots bigint""",
        key=("app_id", "country", "os", "chart_type", "category_id"),
        bucket_column="app_id",
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        *_INGESTED_TABLES,
        *_BENCHMARK_TABLES,
        *_VALUE_TABLES,
        *_MARKET_TABLES,
        *_STREAMING_TABLES,
    )
}

# Changes proposed by the accuracy review, stored separately from their source tables.
_PROPOSAL_TABLES = (
    replace(TABLES["company_games"], layer="analytics", name="reviewed_games"),
    replace(TABLES["benchmark_accuracy"], name="reviewed_accuracy"),
    TableSpec(
        "analytics",
        "reviewed_rules",
        "rule_id bigint, kind string, market string, term string, maps_to string, rate double",
        key=("kind", "market", "term"),
    ),
)
TABLES |= {spec.name: spec for spec in _PROPOSAL_TABLES}
