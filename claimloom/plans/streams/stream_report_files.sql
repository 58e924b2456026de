-- needs: run_files, csv_cells, cleaned_rows
SELECT file_id, site_id, run_date, kind, count(DISTINCT row_no) AS n_rows, coalesce(sum(length(value)), 0)::BIGINT AS n_chars
FROM cleaned_cells
GROUP BY file_id, site_id, run_date, kind
