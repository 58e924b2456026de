-- needs: run_files, csv_cells
SELECT file_id, row_no, list(cell ORDER BY position) AS cells
FROM (SELECT file_id, row_no, position, cell FROM data_cells UNION ALL SELECT file_id, 0, position, column_name FROM headers)
SEMI JOIN report_files USING (file_id)
GROUP BY file_id, row_no
