-- needs: run_files, csv_cells, cleaned_rows, daily_claims
SELECT site_id, claim_id, valid_from, lead(valid_from) OVER (PARTITION BY site_id, claim_id ORDER BY valid_from) AS valid_to,
       status, n_runs
FROM (
    SELECT site_id, claim_id, status, min(run_date) AS valid_from, count(*) AS n_runs
    FROM (SELECT *, row_number() OVER (PARTITION BY site_id, claim_id ORDER BY run_date)
                    - row_number() OVER (PARTITION BY site_id, claim_id, status ORDER BY run_date) AS stretch
          FROM daily_claims)
    GROUP BY site_id, claim_id, status, stretch
)
