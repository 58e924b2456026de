-- needs: run_files, csv_cells, cleaned_rows, typed_rows, half_years
SELECT site_id, run_date, window_start, count(file_id) AS n_rows, count(DISTINCT file_id) AS n_files,
       CASE n_files WHEN 0 THEN 'empty' WHEN 1 THEN 'ok' ELSE 'repeated' END AS verdict
FROM (SELECT DISTINCT site_id, run_date, window_start FROM report_files, half_years)
LEFT JOIN (
    SELECT * FROM typed_rows JOIN half_years ON claim_created_date BETWEEN window_start AND window_end
    WHERE kind = 'claims' AND claim_created_date < run_date
) USING (site_id, run_date, window_start)
GROUP BY site_id, run_date, window_start
