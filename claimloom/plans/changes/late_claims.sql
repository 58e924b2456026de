-- needs: run_files, csv_cells, cleaned_rows, typed_rows, daily_claims
SELECT site_id, claim_id, claim_created_date, run_date AS first_run, previous_run,
       (run_date - claim_created_date)::INT AS days_late
FROM (
    SELECT site_id, claim_id, run_date, min(claim_created_date) AS claim_created_date
    FROM typed_rows WHERE kind = 'claims' AND claim_id IS NOT NULL
    GROUP BY site_id, claim_id, run_date
    QUALIFY run_date = min(run_date) OVER (PARTITION BY site_id, claim_id)
) JOIN claims_runs USING (site_id, run_date)
WHERE claim_created_date < previous_run
