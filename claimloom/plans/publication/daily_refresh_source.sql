-- needs: half_years
WITH nulled AS (
    SELECT DISTINCT 'claims' AS kind, claim_created_date AS day, * EXCLUDE (procedure_code, status, note),
           [CASE WHEN cell NOT IN $NULL_TOKENS THEN cell END FOR cell IN [procedure_code, status, note]] AS texts
    FROM claims
    UNION ALL BY NAME
    SELECT DISTINCT 'submissions' AS kind, claim_created_date AS day, * EXCLUDE (batch_no),
           [CASE WHEN batch_no NOT IN $NULL_TOKENS THEN batch_no END] AS texts
    FROM submissions
    UNION ALL BY NAME
    SELECT DISTINCT 'denials' AS kind, denial_day AS day, * EXCLUDE (denial_type, denial_level, reason),
           [CASE WHEN cell NOT IN $NULL_TOKENS THEN cell END FOR cell IN [denial_type, denial_level, reason]] AS texts
    FROM denials
)
SELECT site_id, kind, CASE WHEN kind = 'claims' THEN window_start ELSE DATE '2023-01-01' END AS window_start,
       count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims,
       coalesce(sum(list_sum([length(trim(cell, $WHITESPACE)) FOR cell IN texts])), 0)::BIGINT AS n_chars,
       sum(total_charge)::DECIMAL(38, 2) AS total_charge
FROM nulled JOIN half_years ON day BETWEEN window_start AND window_end
WHERE day <= DATE '2026-01-03'
GROUP BY 1, 2, 3
