-- uses: landed_records
WITH fields AS (
    SELECT replace(endpoint, '_totals', '') AS kind, country, os, record_date AS period_date,
           granularity, response_id, record_no, r,
           [v ->> '$'
            FOR v IN if(endpoint = 'store_totals', json_extract(r, ['category', 'category_id', 'ca']),
                        json_extract(r, ['category_id', 'category', 'ca']))
            IF v::VARCHAR NOT IN ('null', '""', '0', '0.0')][1] AS code,
           [CASE WHEN json_type(v) LIKE '%BIGINT' THEN nullif(v::BIGINT, 0) END
            FOR v IN json_extract(r, ['units', 'downloads', 'iu', 'au', 'u', 'revenue',
                                      'revenue_cents', 'ir', 'ar', 'r', 'num_apps', 'na'])] AS a
    FROM landed_records
    WHERE endpoint IN ('store_totals', 'genre_totals')
), loaded AS (
    SELECT kind, code AS category_id, country, os, period_date, granularity,
           CASE kind WHEN 'genre' THEN coalesce(r ->> 'category_name', '') END AS category_name,
           coalesce(a[6], a[7], list_sum(a[8:10]), 0)::BIGINT AS revenue_cents,
           coalesce(a[1], a[2], list_sum(a[3:5]), 0)::BIGINT AS downloads,
           CASE kind WHEN 'genre' THEN coalesce(a[11], a[12])::INT END AS num_apps
    FROM fields
    WHERE code IS NOT NULL AND country IS NOT NULL AND period_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, code, country, os, period_date, granularity
                               ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT *, true AS is_loaded FROM loaded
UNION ALL BY NAME
SELECT *, false AS is_loaded
FROM market_totals ANTI JOIN loaded USING (kind, category_id, country, os, period_date, granularity)
