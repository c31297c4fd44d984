-- uses: record_numbers
SELECT app_id, country, os, record_date AS period_date, coalesce(r ->> 'network', '') AS network,
       trunc(number['ad_count'])::INT AS ad_count, number['impression_share'] AS impression_share
FROM record_numbers
WHERE endpoint = 'ad_intel' AND country IS NOT NULL AND record_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_id, country, os, record_date, network
                           ORDER BY response_id DESC, record_no DESC) = 1
