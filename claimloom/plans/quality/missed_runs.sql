-- needs: run_files
WITH calendar AS (
    SELECT site_id, first_day + unnest(range((SELECT max(run_date) FROM report_files) - first_day + 1))::INT AS run_date
    FROM (SELECT site_id, min(run_date) AS first_day FROM report_files GROUP BY site_id)
)
SELECT site_id, min(run_date) AS gap_start, max(run_date) AS gap_end, count(*)::INT AS n_days
FROM (SELECT *, run_date - row_number() OVER (PARTITION BY site_id ORDER BY run_date)::INT AS stretch
      FROM calendar ANTI JOIN report_files USING (site_id, run_date))
GROUP BY site_id, stretch
