-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, kind, sum(n_rows)::BIGINT AS n_rows,
       sum(CASE WHEN modified_at::DATE > run_date THEN n_rows ELSE 0 END)::BIGINT AS n_late_rows
FROM cleaned_files
WHERE n_rows > 0 AND (modified_at::DATE <= run_date OR run_date = DATE '2026-01-02')
GROUP BY ALL
