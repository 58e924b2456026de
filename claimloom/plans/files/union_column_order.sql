-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, kind, column_name,
       row_number() OVER (PARTITION BY site_id, run_date, kind ORDER BY first_seen)::INT AS position,
       n_files, (total - rows_with)::BIGINT AS gap_rows
FROM (
    SELECT site_id, run_date, kind, column_name, min((file_name, position)) AS first_seen, count(*) AS n_files,
           sum(n_rows) AS rows_with
    FROM cleaned_files JOIN headers USING (file_id) GROUP BY ALL
) JOIN (SELECT site_id, run_date, kind, sum(n_rows) AS total FROM cleaned_files GROUP BY ALL) USING (site_id, run_date, kind)
