WITH polls AS (
    SELECT *, try_strptime(regexp_extract(folder, '^[0-9]{8}$'), '%m%d%Y')::DATE AS run_date,
           dense_rank() OVER (PARTITION BY site_id, folder ORDER BY watch DESC, poll_no DESC) AS age
    FROM (SELECT *, 1 AS watch FROM folder_polls UNION SELECT *, 2 FROM later_polls)
), readings AS (
    SELECT *, min(size_bytes) OVER since = max(size_bytes) OVER since AS in_last_streak
    FROM polls SEMI JOIN (SELECT * FROM polls WHERE age = 1) USING (site_id, run_date, file_name)
    WHERE file_name LIKE '%.crdownload' AND size_bytes IS NOT NULL
    WINDOW since AS (PARTITION BY site_id, run_date, file_name ORDER BY age)
)
SELECT site_id, run_date, file_name, size_bytes, min(polled_at) AS idle_since,
       date_sub('second', min(polled_at), max(polled_at)) AS idle_seconds
FROM readings
WHERE in_last_streak
GROUP BY site_id, run_date, file_name, size_bytes
HAVING idle_seconds >= 300
