-- needs: run_files, csv_cells, cleaned_rows, typed_rows, half_years
WITH delivered AS (
    SELECT site_id, run_date, 'Scale_data_report' AS report_name, window_start, window_end
    FROM typed_rows JOIN half_years ON claim_created_date BETWEEN window_start AND window_end
    WHERE kind = 'claims' AND claim_created_date < run_date
    UNION
    SELECT site_id, run_date, if(kind = 'denials', 'Denials Report', 'Submission Date_Custom'),
           DATE '2023-01-01', DATE '9999-12-31'
    FROM cleaned_rows WHERE kind <> 'claims'
)
SELECT site_id, newest AS run_date, report_name, strftime(window_start, '%m%d%Y') AS start_text,
       strftime(least(window_end, newest - 1), '%m%d%Y') AS end_text, last_delivered
FROM (SELECT * EXCLUDE (run_date), max(run_date) AS last_delivered FROM delivered GROUP BY ALL)
JOIN (SELECT site_id, max(run_date) AS newest FROM run_files GROUP BY site_id) USING (site_id)
WHERE last_delivered < newest AND window_start < newest
