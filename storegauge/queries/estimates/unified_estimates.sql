-- uses: monthly_estimates
SELECT m.*, unified_app_id
FROM monthly_estimates m JOIN app_listings USING (app_id, country, os)
WHERE unified_app_id <> ''
