-- needs: run_logs
SELECT site_id, claims_run, denials_run, submissions_run,
       coalesce(claims_run = denials_run AND denials_run = submissions_run, false) AS consistent,
       CASE WHEN claims_run IS NOT NULL AND denials_run IS NOT NULL AND submissions_run IS NOT NULL
            THEN newest - least(claims_run, denials_run, submissions_run) END::INT AS days_behind
FROM (
    SELECT site_id, max(run_date) AS newest,
           last(run_date ORDER BY started_at, attempt_id)
               FILTER (verified AND object_name = 'full_data_claims.parquet') AS claims_run,
           last(run_date ORDER BY started_at, attempt_id)
               FILTER (verified AND object_name = 'denials_report.csv') AS denials_run,
           last(run_date ORDER BY started_at, attempt_id)
               FILTER (verified AND object_name = 'claim_submission_date.csv') AS submissions_run
    FROM attempts GROUP BY site_id
)
