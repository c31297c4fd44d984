-- uses: load_retention
SELECT * FROM load_retention
UNION ALL BY NAME
SELECT * FROM app_retention ANTI JOIN load_retention USING (app_id, os, cohort_date)
