-- needs: run_files, csv_cells, cleaned_rows
SELECT practice_id, practice_name, count(DISTINCT site_id) AS n_sites, sum(n_rows)::BIGINT AS n_rows,
       min(run_date) AS oldest_run, max(run_date) AS newest_run
FROM (SELECT * FROM cleaned_files WHERE kind = 'claims' QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id))
LEFT JOIN practices USING (practice_id)
WHERE n_rows > 0
GROUP BY ALL
