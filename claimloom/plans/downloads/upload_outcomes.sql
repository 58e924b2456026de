-- needs: run_logs
SELECT site_id, run_date, object_name, count(*) AS n_attempts, count(*) FILTER (NOT verified) AS n_failed,
       last(CASE WHEN verified THEN 'verified' WHEN error_text IS NOT NULL THEN 'error'
                 WHEN remote_bytes IS NULL THEN 'interrupted' ELSE 'size_mismatch' END
            ORDER BY started_at, attempt_id) AS last_result,
       min(started_at) FILTER (verified) AS verified_at
FROM attempts
GROUP BY ALL
