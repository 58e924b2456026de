-- needs: half_years
SELECT site_id, window_start,
       count(DISTINCT claim_id) FILTER (entered_at < DATE '2026-01-01' AND claim_created_date < DATE '2026-01-01') AS n_before,
       count(DISTINCT claim_id) AS n_after,
       n_before <> n_after AS rewritten
FROM claims JOIN half_years ON claim_created_date BETWEEN window_start AND window_end
WHERE entered_at < DATE '2026-01-04' AND claim_created_date < DATE '2026-01-04'
GROUP BY site_id, window_start
