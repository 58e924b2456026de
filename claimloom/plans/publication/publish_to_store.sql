-- needs: run_files, csv_cells, cleaned_rows, run_datasets
SELECT site_id, run_date, site_id || '/' || object_name AS object_path, n_rows, n_chars
FROM (SELECT * FROM run_datasets QUALIFY count(*) OVER (PARTITION BY site_id, run_date) = 3)
QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id)
