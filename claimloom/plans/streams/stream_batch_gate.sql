-- needs: run_files
SELECT site_id, run_date, count(*) AS n_files,
       CASE WHEN n_files < 8 THEN 'missing' WHEN n_files = 8 THEN 'ready' ELSE 'excess' END AS status,
       list(modified_at ORDER BY modified_at)[8] AS completed_at
FROM run_files
WHERE lower(file_name) LIKE '%.csv'
GROUP BY site_id, run_date
