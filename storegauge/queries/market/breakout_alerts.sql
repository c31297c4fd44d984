-- uses: genre_concentration
SELECT category, country, c.month, c.top1_app_id, c.top1_app_name, p.top1_app_id AS previous_app_id,
       c.top1_share_pct, p.top1_share_pct AS previous_share_pct,
       c.top1_share_pct - p.top1_share_pct AS jump_pp, c.top1_app_id <> p.top1_app_id AS is_new_leader
FROM genre_concentration c JOIN genre_concentration p USING (category, country)
WHERE p.month = c.month - INTERVAL 1 MONTH AND jump_pp > 10
