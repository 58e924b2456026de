-- needs: run_logs, half_years
WITH planned AS (
    SELECT site_id, run_date, report_name, window_start, least(window_end, run_date - 1) AS window_end
    FROM (SELECT DISTINCT site_id, run_date FROM requests), (
        SELECT 'Scale_data_report' AS report_name, * FROM half_years
        UNION ALL SELECT unnest(['Submission Date_Custom', 'Denials Report']), DATE '2023-01-01', DATE '9999-12-31')
    WHERE window_start < run_date
)
SELECT site_id, run_date, report_name, window_start, window_end, count(request_id) AS n_requests,
       NOT coalesce(bool_or(accepted), false) AS redo
FROM (SELECT *, strftime(window_start, '%m%d%Y') AS start_text, strftime(window_end, '%m%d%Y') AS end_text FROM planned)
LEFT JOIN requests USING (site_id, run_date, report_name, start_text, end_text)
GROUP BY site_id, run_date, report_name, window_start, window_end
