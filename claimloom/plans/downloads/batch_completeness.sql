-- needs: run_logs
SELECT site_id, run_date, count(*) FILTER (is_csv) AS n_files,
       CASE WHEN n_files < 8 THEN 'missing' WHEN n_files > 8 THEN 'excess'
            WHEN count(*) FILTER (is_csv AND now.size_bytes = earlier.size_bytes) = 8 THEN 'ready'
            ELSE 'unstable' END AS status
FROM (SELECT *, lower(file_name) LIKE '%.csv' AS is_csv FROM polls WHERE age = 1) now
LEFT JOIN (SELECT * FROM polls WHERE age = 2) earlier USING (site_id, run_date, file_name)
GROUP BY site_id, run_date
