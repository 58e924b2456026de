-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, kind, count(*) AS n_files, sum(n_records)::BIGINT AS n_records, sum(n_rows)::BIGINT AS n_rows
FROM cleaned_files
WHERE folder = '01022026'
GROUP BY ALL
