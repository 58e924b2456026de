WITH calendar AS (
    SELECT DATE '2023-01-01' + unnest(range(DATE '2026-01-04' - DATE '2023-01-01'))::INT AS backlog_day
), waiting AS (
    SELECT practice_id, backlog_day, claim_id, total_charge
    FROM (SELECT DISTINCT * FROM claims)
    LEFT JOIN (SELECT claim_id, min(submission_date) AS first_submitted FROM submissions GROUP BY claim_id) USING (claim_id)
    JOIN calendar ON backlog_day >= claim_created_date AND backlog_day < coalesce(first_submitted, DATE '9999-12-31')
)
SELECT practice_id, backlog_day, count(claim_id) AS n_waiting, coalesce(sum(total_charge), 0)::DECIMAL(38, 2) AS waiting_charge
FROM (SELECT * FROM (SELECT DISTINCT practice_id FROM claims), calendar)
LEFT JOIN waiting USING (practice_id, backlog_day)
GROUP BY practice_id, backlog_day
