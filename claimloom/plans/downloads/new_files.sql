-- needs: run_logs
SELECT site_id, run_date, file_name, poll_no AS first_poll_no, polled_at AS first_seen_at, size_bytes AS first_size
FROM polls
QUALIFY poll_no = min(poll_no) OVER (PARTITION BY site_id, run_date, file_name)
    AND poll_no > min(poll_no) OVER (PARTITION BY site_id, run_date)
    AND file_name NOT LIKE '%.crdownload'
