-- The distinct rows of the three logs that belong to a run.
polls AS (
    SELECT *, dense_rank() OVER (PARTITION BY site_id, run_date ORDER BY poll_no DESC) AS age
    FROM (SELECT DISTINCT *, try_strptime(regexp_extract(folder, '^[0-9]{8}$'), '%m%d%Y')::DATE AS run_date FROM folder_polls)
    WHERE run_date IS NOT NULL
),
requests AS (
    SELECT *, try_strptime(regexp_extract(folder, '^[0-9]{8}$'), '%m%d%Y')::DATE AS run_date
    FROM export_requests WHERE run_date IS NOT NULL
),
attempts AS (
    SELECT DISTINCT *, try_strptime(regexp_extract(folder, '^[0-9]{8}$'), '%m%d%Y')::DATE AS run_date,
           coalesce(error_text IS NULL AND remote_bytes = local_bytes, false) AS verified
    FROM upload_attempts WHERE run_date IS NOT NULL
)
