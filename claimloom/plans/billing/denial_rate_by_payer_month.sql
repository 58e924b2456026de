SELECT payer_id, date_trunc('month', claim_created_date)::DATE AS month_start, payer_name,
       count(*) AS n_claims, count(denied) AS n_denied, count(denied) / count(*) AS denial_rate,
       coalesce(sum(total_charge), 0)::DECIMAL(38, 2) AS billed,
       coalesce(sum(total_charge) FILTER (denied), 0)::DECIMAL(38, 2) AS denied_billed
FROM (SELECT DISTINCT * FROM claims WHERE claim_created_date IS NOT NULL)
LEFT JOIN (SELECT DISTINCT claim_id, true AS denied FROM denials) USING (claim_id)
LEFT JOIN payers USING (payer_id)
GROUP BY 1, 2, 3
