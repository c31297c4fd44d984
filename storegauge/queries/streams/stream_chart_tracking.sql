SELECT app_id, country, os, chart_type, category_id, min(chart_date) AS first_date,
       max(chart_date) AS last_date, arg_max(chart_rank, chart_date) AS latest_rank,
       min(chart_rank) AS best_rank, first(chart_date ORDER BY chart_rank, chart_date) AS best_date,
       count(*) AS snapshots, count(*) FILTER (chart_rank <= 10) AS top10_snapshots
FROM chart_ranks
WHERE chart_rank IS NOT NULL
GROUP BY ALL
