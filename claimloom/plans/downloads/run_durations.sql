-- needs: run_logs
SELECT site_id, run_date, started_at, last_poll_at, last_upload_at,
       (epoch_us(last_poll_at) - epoch_us(started_at)) // 1000000 AS wait_seconds,
       (epoch_us(last_upload_at) - epoch_us(started_at)) // 1000000 AS total_seconds
FROM (SELECT site_id, run_date, min(requested_at) AS started_at FROM requests GROUP BY ALL)
FULL JOIN (SELECT site_id, run_date, max(polled_at) AS last_poll_at FROM polls GROUP BY ALL) USING (site_id, run_date)
FULL JOIN (SELECT site_id, run_date, max(started_at) AS last_upload_at FROM attempts GROUP BY ALL) USING (site_id, run_date)
