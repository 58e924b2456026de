-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, kind, count(*) AS n_files, sum(n_rows)::BIGINT AS n_rows
FROM cleaned_files
GROUP BY site_id, run_date, kind
QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id, kind)
