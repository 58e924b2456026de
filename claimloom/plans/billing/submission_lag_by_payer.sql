SELECT payer_id, n_claims, mean_lag, lags[(n_claims + 1) // 2] AS p50_lag, lags[(n_claims * 9 + 9) // 10] AS p90_lag,
       lags[-1] AS max_lag
FROM (
    SELECT payer_id, count(*) AS n_claims, avg(days) AS mean_lag, list(days ORDER BY days) AS lags
    FROM (
        SELECT payer_id, (first_submitted - claim_created_date)::INT AS days
        FROM (SELECT DISTINCT * FROM claims)
        JOIN (SELECT claim_id, min(submission_date) AS first_submitted FROM submissions GROUP BY claim_id) USING (claim_id)
    )
    WHERE days >= 0
    GROUP BY payer_id
)
