"""Build a copy of the sample tables with synthetic data quality issues for testing."""

from pathlib import Path

import duckdb

from storegauge.sources.inputs import INPUT_SCHEMAS

# ``one_in(n, x)`` deterministically samples about 1 in n values of x by hash.
_DIRTY_DATA_QUERIES = {
    # Adds key skew (a third of the rows restate one key), tied values, misaligned dates
    # and an unexpected third store.
    "app_estimates": """
        SELECT * REPLACE (
            if(one_in(40, app_id), '', app_id) AS app_id,
            if(one_in(9, app_id), 'web', os) AS os,
            if(one_in(50, load_id), period_date + 14, period_date) AS period_date,
            CASE WHEN one_in(7, load_id) THEN NULL WHEN one_in(11, load_id) THEN -downloads
                 ELSE downloads END AS downloads,
            CASE WHEN one_in(13, load_id) THEN -revenue_cents WHEN one_in(3, app_id) THEN 102400
                 ELSE revenue_cents END AS revenue_cents)
        FROM original
        UNION ALL
        SELECT hot.* REPLACE (-n AS load_id, n AS revenue_cents)
        FROM (FROM original ORDER BY load_id LIMIT 1) hot, range(1, 3000) loads(n)""",
    "app_listings": """
        SELECT * REPLACE (
            if(one_in(9, app_id), 'web', os) AS os,
            CASE WHEN one_in(8, app_id || country) THEN NULL
                 WHEN one_in(5, country || app_id) THEN (FROM hot_app)
                 ELSE unified_app_id END AS unified_app_id,
            if(one_in(6, app_id || country), NULL, app_name) AS app_name,
            if(one_in(4, country), ' ' || upper(publisher_name), publisher_name) AS publisher_name,
            if(one_in(7, country || app_id), 'NaN', category_id) AS category_id)
        FROM original""",
    "app_catalog": """
        SELECT * REPLACE (if(one_in(5, entry_id), '  ', sub_genre) AS sub_genre) FROM original""",
    "chart_ranks": """
        SELECT * REPLACE (if(one_in(4, (app_id, chart_date)), NULL, (chart_rank - 1) * 30)::INT
                              AS chart_rank)
        FROM original""",
    "app_retention": """
        SELECT * REPLACE (if(one_in(2, app_id), NULL, retention_d1) AS retention_d1,
                          if(one_in(2, app_id), NULL, retention_d7) AS retention_d7)
        FROM original""",
    "market_totals": """
        SELECT * REPLACE (CASE WHEN kind = 'store' AND country = 'TH' THEN NULL
                               WHEN kind = 'store' AND country = 'PH' THEN 0
                               ELSE revenue_cents END AS revenue_cents)
        FROM original""",
    "company_games": """
        SELECT * REPLACE (
            if(one_in(4, game_id), NULL, product_name) AS product_name,
            if(one_in(3, game_id), (FROM hot_app), unified_app_id) AS unified_app_id,
            if(one_in(5, game_id), 'Unknown', genre) AS genre,
            if(one_in(7, game_id), 0, iap_pct_override) AS iap_pct_override)
        FROM original""",
    "launch_revenue": """
        SELECT * REPLACE (if(one_in(5, product_code), NULL, m1) AS m1, 4096::DOUBLE AS m2)
        FROM original""",
    "api_responses": """
        SELECT * REPLACE (if(one_in(10, response_id), body || ']', body) AS body,
                          if(one_in(7, response_id), NULL, country) AS country)
        FROM (FROM original UNION ALL FROM original WHERE one_in(3, response_id))""",
    "rule_sets": """
        SELECT * REPLACE (if(one_in(3, rule_id), NULL, rate) AS rate)
        FROM original
        WHERE NOT (kind IN ('primary', 'context') AND market = 'Thailand')""",
}


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE MACRO one_in(n, x) AS md5_number(x::VARCHAR || n) % n = 0"
        )
        connection.execute(f"""CREATE TABLE hot_app AS
            SELECT max(unified_app_id) FROM '{source_dir}/company_games.parquet'""")
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE OR REPLACE VIEW original AS FROM '{source_dir}/{table_name}.parquet'"
            )
            query = _DIRTY_DATA_QUERIES.get(table_name, "FROM original")
            connection.execute(f"COPY ({query}) TO '{target_dir}/{table_name}.parquet'")
    return target_dir
