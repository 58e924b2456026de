-- needs: run_files, csv_cells, cleaned_rows, run_datasets
SELECT * FROM run_datasets
