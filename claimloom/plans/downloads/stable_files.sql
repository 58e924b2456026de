-- needs: run_logs
SELECT site_id, run_date, file_name, now.size_bytes,
       count(*) FILTER (other.age <= 2 AND other.size_bytes = now.size_bytes) = 2 AS stable_quick,
       count(*) FILTER (other.age <= 4 AND other.size_bytes = now.size_bytes) = 4 AS stable_strict
FROM polls now JOIN polls other USING (site_id, run_date, file_name)
WHERE now.age = 1
GROUP BY site_id, run_date, file_name, now.size_bytes
