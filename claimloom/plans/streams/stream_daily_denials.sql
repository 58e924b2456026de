SELECT payer_id, denial_day, count(*) AS n_denials, sum(total_charge)::DECIMAL(38, 2) AS total_charge
FROM (SELECT DISTINCT * FROM denials WHERE denial_day IS NOT NULL)
GROUP BY ALL
