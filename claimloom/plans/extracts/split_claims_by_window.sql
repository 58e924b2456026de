-- needs: half_years
SELECT practice_id, window_start, window_end, count(day) AS n_rows, min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT practice_id, window_start, last_day AS window_end,
           CASE WHEN claim_created_date BETWEEN window_start AND last_day THEN claim_created_date END AS day
    FROM claims, (SELECT window_start, least(window_end, DATE '2026-01-03') AS last_day FROM half_years)
)
GROUP BY ALL
