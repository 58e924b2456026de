-- needs: half_years
WITH RECURSIVE counted AS (
    SELECT practice_id, list(claim_created_date) AS days FROM claims
    WHERE claim_created_date BETWEEN DATE '2023-01-01' AND DATE '2026-01-03' GROUP BY practice_id
), pieces AS (
    SELECT practice_id, window_start AS a, least(window_end, DATE '2026-01-03') AS b, 0 AS depth FROM counted, half_years
    UNION ALL
    SELECT practice_id, unnest([a, a + half]), unnest([a + half - 1, b]), depth + 1
    FROM (SELECT *, ceil((b - a + 1) / 2)::INT AS half FROM pieces JOIN counted USING (practice_id))
    WHERE a < b AND len([day FOR day IN days IF day BETWEEN a AND b]) * 50 > len(days)
)
SELECT practice_id, a AS window_start, b AS window_end, len([day FOR day IN days IF day BETWEEN a AND b]) AS n_rows, depth
FROM pieces JOIN counted USING (practice_id)
WHERE a = b OR n_rows * 50 <= len(days)
