-- The row that counts for each claim in each run, and the order of the runs that have a claims file.
daily_claims AS (
    SELECT site_id, run_date, claim_id, r['status'] AS status, r['total_charge'] AS total_charge
    FROM cleaned_rows
    WHERE kind = 'claims' AND claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, run_date, claim_id
        ORDER BY modified_at DESC, r['status'] DESC NULLS LAST, r['total_charge'] DESC NULLS LAST) = 1
),
claims_runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY site_id ORDER BY run_date) AS previous_run,
           run_date = max(run_date) OVER (PARTITION BY site_id) AS is_newest
    FROM (SELECT DISTINCT site_id, run_date FROM routed_files WHERE kind = 'claims')
)
