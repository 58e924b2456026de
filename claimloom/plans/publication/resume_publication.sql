-- needs: run_files, csv_cells, cleaned_rows, run_logs
WITH wanted AS (
    SELECT site_id, run_date, unnest(['claims', 'denials', 'submissions']) AS kind,
           unnest(['full_data_claims.parquet', 'denials_report.csv', 'claim_submission_date.csv']) AS object_name
    FROM (SELECT site_id, max(run_date) AS run_date FROM report_files GROUP BY site_id)
)
SELECT site_id, run_date, object_name,
       CASE WHEN verified THEN 'kept' WHEN available IS NULL THEN 'no_input' ELSE 'published' END AS action,
       CASE WHEN verified IS NULL THEN available END AS n_rows
FROM wanted
LEFT JOIN (SELECT DISTINCT site_id, run_date, object_name, verified FROM attempts WHERE verified)
    USING (site_id, run_date, object_name)
LEFT JOIN (SELECT site_id, run_date, kind, sum(n_rows)::BIGINT AS available FROM cleaned_files GROUP BY ALL)
    USING (site_id, run_date, kind)
