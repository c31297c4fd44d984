SELECT DISTINCT e.endpoint, l.app_id, l.os, make_date(y, 1, 1) AS slice_start,
       least(make_date(y, 12, 31), DATE '2026-03-31') AS slice_end
FROM app_listings l, (VALUES ('active_users'), ('retention')) e(endpoint), range(2019, 2027) years(y)
WHERE l.os IN ('ios', 'android') AND l.app_id <> '' AND l.unified_app_id <> ''
  AND l.unified_app_id IN (SELECT unified_app_id FROM company_games)
  AND NOT EXISTS (SELECT 1 FROM api_responses r
                  WHERE r.endpoint = e.endpoint AND r.app_id = l.app_id AND r.os = l.os
                    AND r.http_status = 200)
