SELECT claim_id, site_id, claim_created_date, submission_date, batch_no, electronic
FROM submissions
WHERE claim_created_date BETWEEN DATE '2023-01-01' AND DATE '2026-01-03'
