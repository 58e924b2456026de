-- needs: run_files, csv_cells, cleaned_rows, typed_rows
WITH chosen AS (
    SELECT * FROM typed_rows SEMI JOIN (
        SELECT site_id, max(run_date) AS run_date
        FROM (SELECT site_id, run_date FROM routed_files GROUP BY ALL HAVING count(DISTINCT kind) = 3) GROUP BY site_id
    ) USING (site_id, run_date)
    WHERE claim_id IS NOT NULL
)
SELECT site_id, run_date, claim_id, total_charge, first_submitted, last_submitted, last_denied,
       coalesce(n_days, 0) AS n_denial_days,
       CASE WHEN last_denied IS NULL THEN CASE WHEN last_submitted IS NULL THEN 'unsubmitted' ELSE 'submitted' END
            WHEN last_submitted > last_denied THEN 'resubmitted' ELSE 'denied' END AS stage
FROM (SELECT site_id, run_date, claim_id, max(total_charge) AS total_charge FROM chosen WHERE kind = 'claims' GROUP BY ALL)
LEFT JOIN (SELECT site_id, claim_id, min(submission_date) AS first_submitted, max(submission_date) AS last_submitted
           FROM chosen WHERE kind = 'submissions' GROUP BY ALL) USING (site_id, claim_id)
LEFT JOIN (SELECT site_id, claim_id, max(denial_day) AS last_denied, count(DISTINCT denial_day) AS n_days
           FROM chosen WHERE kind = 'denials' GROUP BY ALL) USING (site_id, claim_id)
