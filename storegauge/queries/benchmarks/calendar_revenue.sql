-- uses: launch_cells, rated_games
SELECT product_code, market, (date_trunc('month', ob_date) + to_months(period))::DATE AS month,
       product_name, genre, unified_app_id, period, gross_usd, configured_rate,
       coalesce(iap_pct_override, configured_rate) AS iap_pct, gross_usd * iap_pct AS actual_usd
FROM launch_cells JOIN rated_games USING (product_code, market)
WHERE ob_date IS NOT NULL AND gross_usd > 0
QUALIFY row_number() OVER (PARTITION BY product_code, market, month ORDER BY ob_date DESC) = 1
