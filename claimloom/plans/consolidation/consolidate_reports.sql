-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, kind, column_name, n_rows, count(*) AS n_filled, sum(length(value))::BIGINT AS n_chars
FROM cleaned_cells
JOIN (SELECT site_id, run_date, kind, sum(n_rows)::BIGINT AS n_rows FROM cleaned_files GROUP BY ALL)
    USING (site_id, run_date, kind)
WHERE value <> ''
GROUP BY ALL
