-- uses: record_numbers
SELECT app_id, country, os, record_date AS period_date, number['rating_avg'] AS rating_avg,
       trunc(number['ratings_count'])::BIGINT AS ratings_count
FROM record_numbers
WHERE endpoint = 'ratings' AND country IS NOT NULL AND record_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id, country, os, record_date ORDER BY response_id DESC, record_no DESC) = 1
