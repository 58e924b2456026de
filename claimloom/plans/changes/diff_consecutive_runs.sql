-- needs: run_files, csv_cells, cleaned_rows, daily_claims
WITH later AS (SELECT *, true AS listed FROM daily_claims JOIN claims_runs USING (site_id, run_date)),
earlier AS (
    SELECT *, true AS listed
    FROM (SELECT * RENAME (run_date AS previous_run) FROM daily_claims) JOIN claims_runs USING (site_id, previous_run)
)
SELECT site_id, run_date, claim_id, previous_run,
       CASE WHEN earlier.listed IS NULL THEN 'added' WHEN later.listed IS NULL THEN 'removed'
            WHEN earlier.status IS DISTINCT FROM later.status
              OR earlier.total_charge IS DISTINCT FROM later.total_charge THEN 'changed' END AS change,
       earlier.status AS old_status, later.status AS new_status,
       earlier.total_charge AS old_charge, later.total_charge AS new_charge
FROM earlier FULL JOIN later USING (site_id, run_date, previous_run, claim_id)
WHERE previous_run IS NOT NULL AND change IS NOT NULL
