-- needs: run_files, csv_cells, column_types
SELECT * FROM column_types SEMI JOIN report_files USING (file_id)
