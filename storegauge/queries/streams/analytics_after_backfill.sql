-- uses: backfilled_retention
WITH app_retention AS (FROM backfilled_retention)
FROM ${ltv_from_active_users}
