-- needs: run_files, csv_cells, cleaned_rows
SELECT file_id, kind, n_records, coalesce(n_short, 0) AS n_short, coalesce(n_nulled, 0) AS n_nulled,
       n_records - n_rows AS n_dropped, n_rows, coalesce(n_trimmed, 0) AS n_trimmed
FROM cleaned_files
LEFT JOIN (SELECT file_id, count(DISTINCT row_no) FILTER (cell IS NULL) AS n_short, count(cell) - count(nulled) AS n_nulled
           FROM data_cells GROUP BY file_id) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) FILTER (value <> nulled) AS n_trimmed FROM cleaned_cells GROUP BY file_id) USING (file_id)
