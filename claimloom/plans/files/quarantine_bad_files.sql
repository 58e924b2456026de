-- needs: run_files, csv_cells
SELECT file_id, site_id, run_date, file_name, coalesce(fault, 'unknown_title') AS reason
FROM report_files JOIN faults USING (file_id)
WHERE fault IS NOT NULL OR kind IS NULL
