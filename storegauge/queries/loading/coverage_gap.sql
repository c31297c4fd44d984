SELECT coalesce(last_month, DATE '2025-04-01') AS gap_start,
       if(last_month IS NULL, DATE '2026-03-31', DATE '2026-04-01') AS gap_end
FROM (SELECT date_trunc('month', max(period_date))::DATE AS last_month
      FROM app_estimates WHERE origin = 'file')
WHERE gap_start < DATE '2026-04-01'
