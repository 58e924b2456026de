-- needs: run_files, csv_cells, cleaned_rows
WITH names AS (SELECT DISTINCT site_id, kind, run_date AS seen_on, column_name FROM routed_files JOIN headers USING (file_id)),
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY site_id, kind ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT site_id, kind, run_date FROM routed_files)
)
SELECT site_id, run_date, kind, column_name,
       CASE WHEN max(seen_on) = run_date THEN 'added' ELSE 'removed' END AS change, previous_run
FROM runs JOIN names USING (site_id, kind)
WHERE previous_run IS NOT NULL AND seen_on IN (run_date, previous_run)
GROUP BY site_id, run_date, kind, column_name, previous_run
HAVING count(*) = 1
