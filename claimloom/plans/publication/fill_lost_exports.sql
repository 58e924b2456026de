-- needs: run_files, csv_cells, cleaned_rows, typed_rows, half_years
WITH placed AS (
    SELECT site_id, kind, window_start, run_date, r
    FROM typed_rows JOIN half_years ON claim_created_date BETWEEN window_start AND window_end
    WHERE kind = 'claims' AND claim_created_date < run_date
    UNION ALL
    SELECT site_id, kind, DATE '2023-01-01', run_date, r FROM cleaned_rows WHERE kind <> 'claims'
)
SELECT site_id, kind, window_start, run_date AS source_run, count(*) AS n_rows,
       coalesce(sum(list_sum([length(cell) FOR cell IN map_values(r)])), 0)::BIGINT AS n_chars,
       (newest - run_date)::INT AS days_stale
FROM placed JOIN (SELECT site_id, max(run_date) AS newest FROM run_files GROUP BY site_id) USING (site_id)
GROUP BY site_id, kind, window_start, run_date, newest
QUALIFY run_date = max(run_date) OVER (PARTITION BY site_id, kind, window_start)
