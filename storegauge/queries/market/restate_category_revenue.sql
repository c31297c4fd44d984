-- uses: load_taxonomy_changes, monthly_estimates, app_category
WITH changes AS (
    SELECT unified_id AS unified_app_id, genre_from, genre_to, file_id,
           make_timestamp(epoch_us(landed_at))::DATE AS effective
    FROM load_taxonomy_changes JOIN landed_files USING (file_id)
    WHERE genre_from IS NOT NULL AND genre_to IS NOT NULL
), views AS (
    SELECT country, m.month, revenue_cents AS cents,
           coalesce(arg_max(genre_to, (effective, file_id)) FILTER (effective <= last_day(m.month)),
                    arg_min(genre_from, (effective, file_id)), category) AS was,
           coalesce(arg_max(genre_to, (effective, file_id)), category) AS now
    FROM monthly_estimates m JOIN app_category USING (app_id) LEFT JOIN changes USING (unified_app_id)
    WHERE revenue_cents > 0
    GROUP BY app_id, country, os, m.month, revenue_cents, category
), sides AS (
    SELECT was AS category, country, month, cents AS then_cents, 0 AS now_cents, was <> now AS moved
    FROM views
    UNION ALL
    SELECT now, country, month, 0, cents, was <> now FROM views
)
SELECT category, country, month, sum(then_cents)::BIGINT AS then_cents,
       sum(now_cents)::BIGINT AS now_cents,
       sum(if(moved, then_cents, 0))::BIGINT AS moved_out_cents,
       sum(if(moved, now_cents, 0))::BIGINT AS moved_in_cents
FROM sides
GROUP BY ALL
