-- needs: run_logs
WITH days AS (
    SELECT *, DATE '2023-01-01' + unnest(range(run_date - DATE '2023-01-01'))::INT AS day
    FROM (SELECT DISTINCT site_id, run_date,
                 unnest(['Scale_data_report', 'Submission Date_Custom', 'Denials Report']) AS report_name FROM requests)
), ranges AS (
    SELECT *, try_strptime(regexp_extract(start_text, '^[0-9]{8}$'), '%m%d%Y')::DATE AS first_day,
           try_strptime(regexp_extract(end_text, '^[0-9]{8}$'), '%m%d%Y')::DATE AS last_day
    FROM requests WHERE accepted
), covers AS (
    SELECT site_id, run_date, report_name, day,
           CASE count(*) FILTER (day BETWEEN first_day AND last_day) WHEN 0 THEN 'gap' WHEN 1 THEN NULL ELSE 'overlap' END AS problem
    FROM days LEFT JOIN ranges USING (site_id, run_date, report_name)
    GROUP BY site_id, run_date, report_name, day
)
SELECT site_id, run_date, report_name, min(day) AS from_day, max(day) AS to_day, problem
FROM (SELECT *, day - row_number() OVER (PARTITION BY site_id, run_date, report_name, problem ORDER BY day)::INT AS stretch
      FROM covers WHERE problem IS NOT NULL)
GROUP BY site_id, run_date, report_name, problem, stretch
