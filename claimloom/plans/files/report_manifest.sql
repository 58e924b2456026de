-- needs: run_files
SELECT file_id, site_id, run_date, file_name, is_report AS exact_suffix, octet_length(raw_content) AS size_bytes,
       title, first_cell, csv_cell, kind
FROM run_files
WHERE lower(file_name) LIKE '%.csv'
