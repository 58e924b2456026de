-- needs: run_logs
WITH runs AS (
    SELECT site_id, run_date, min(polled_at) + INTERVAL 6000 SECOND AS deadline, max(polled_at) AS last_poll_at
    FROM polls GROUP BY site_id, run_date
), settled AS (
    SELECT site_id, run_date, file_name, now.poll_no, now.polled_at, size_bytes
    FROM polls now JOIN polls other USING (site_id, run_date, file_name, size_bytes)
    WHERE other.poll_no BETWEEN now.poll_no - 3 AND now.poll_no
    GROUP BY site_id, run_date, file_name, now.poll_no, now.polled_at, size_bytes
    HAVING count(*) = 4
    QUALIFY now.poll_no = min(now.poll_no) OVER (PARTITION BY site_id, run_date, file_name)
)
SELECT site_id, run_date, file_name,
       CASE WHEN polled_at <= deadline THEN 'finished' WHEN last_poll_at > deadline THEN 'timed_out' ELSE 'waiting' END AS outcome,
       CASE WHEN polled_at <= deadline THEN poll_no END AS poll_no,
       CASE WHEN polled_at <= deadline THEN size_bytes END AS size_bytes
FROM (SELECT DISTINCT site_id, run_date, file_name FROM polls WHERE file_name NOT LIKE '%.crdownload')
JOIN runs USING (site_id, run_date)
LEFT JOIN settled USING (site_id, run_date, file_name)
