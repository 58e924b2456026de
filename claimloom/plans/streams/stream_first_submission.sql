SELECT claim_id, claims.claim_created_date, min(submission_date) AS first_submitted,
       (min(submission_date) - claims.claim_created_date)::INT AS lag_days
FROM claims JOIN submissions USING (claim_id)
WHERE submission_date BETWEEN claims.claim_created_date AND claims.claim_created_date + 30
GROUP BY claim_id, claims.claim_created_date
