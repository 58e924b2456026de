-- needs: run_files, csv_cells, cleaned_rows
SELECT *, n_rows / nullif(previous_rows, 0) AS ratio, coalesce(n_rows * 10 < previous_rows * 9, false) AS shrunk
FROM (
    SELECT *, lag(n_rows) OVER (PARTITION BY site_id, kind ORDER BY run_date) AS previous_rows
    FROM (
        SELECT site_id, run_date, kind, coalesce(sum(n_rows), 0)::BIGINT AS n_rows
        FROM (SELECT DISTINCT site_id, run_date, unnest(['claims', 'denials', 'submissions']) AS kind FROM report_files)
        LEFT JOIN cleaned_files USING (site_id, run_date, kind)
        GROUP BY site_id, run_date, kind
    )
)
