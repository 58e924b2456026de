-- needs: run_files
SELECT file_id, site_id, run_date, first_value(file_id) OVER copies AS original_file_id,
       run_date = first_value(run_date) OVER copies AS same_run, octet_length(raw_content) AS size_bytes
FROM report_files
WHERE octet_length(raw_content) > 0
WINDOW copies AS (PARTITION BY site_id, raw_content ORDER BY modified_at, file_id)
QUALIFY file_id <> original_file_id
