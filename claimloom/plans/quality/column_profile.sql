-- needs: run_files, csv_cells, cleaned_rows
SELECT kind, column_name, n_rows, n_rows - count(value) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT nullif(value, '')) AS n_distinct, min(nullif(value, '')) AS min_value,
       max(nullif(value, '')) AS max_value, max(length(nullif(value, '')))::INT AS max_length
FROM (SELECT DISTINCT kind, column_name FROM routed_files JOIN headers USING (file_id))
JOIN (SELECT kind, sum(n_rows)::BIGINT AS n_rows FROM cleaned_files GROUP BY kind) USING (kind)
LEFT JOIN cleaned_cells USING (kind, column_name)
GROUP BY kind, column_name, n_rows
