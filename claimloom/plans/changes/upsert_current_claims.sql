-- needs: run_files, csv_cells, cleaned_rows, daily_claims
SELECT site_id, claim_id, status, total_charge, min(run_date) OVER claim AS first_run, run_date AS last_run,
       is_newest AS still_listed
FROM daily_claims JOIN claims_runs USING (site_id, run_date)
WINDOW claim AS (PARTITION BY site_id, claim_id)
QUALIFY run_date = max(run_date) OVER claim
