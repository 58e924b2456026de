-- needs: run_files, csv_cells, cleaned_rows, run_logs
WITH steady AS (
    SELECT site_id, run_date, file_name, true AS is_steady FROM polls WHERE age <= 2
    GROUP BY site_id, run_date, file_name HAVING count(size_bytes) = 2 AND min(size_bytes) = max(size_bytes)
), runs AS (
    SELECT site_id, run_date, count(*) = 8 AND count(is_steady) = 8 AS complete
    FROM report_files LEFT JOIN steady USING (site_id, run_date, file_name) GROUP BY site_id, run_date
), published AS (
    SELECT * FROM (
        SELECT site_id, run_date,
               sum(n_rows) FILTER (kind = 'claims')::BIGINT AS claims_rows,
               sum(n_rows) FILTER (kind = 'denials')::BIGINT AS denials_rows,
               sum(n_rows) FILTER (kind = 'submissions')::BIGINT AS submissions_rows
        FROM runs JOIN cleaned_files USING (site_id, run_date)
        WHERE complete GROUP BY site_id, run_date HAVING count(DISTINCT kind) = 3
    ) QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id)
)
SELECT site_id, published.run_date, claims_rows, denials_rows, submissions_rows,
       count(*) FILTER (published.run_date IS NULL OR runs.run_date > published.run_date) AS held_runs
FROM runs LEFT JOIN published USING (site_id)
GROUP BY ALL
