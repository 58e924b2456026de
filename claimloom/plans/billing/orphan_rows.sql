SELECT kind, site_id, claim_id,
       CASE WHEN claim_id IS NULL THEN 'no_claim_id' WHEN known IS NULL THEN 'unknown_claim'
            WHEN day < claim_created_date THEN 'before_creation' END AS problem,
       count(*) AS n_rows
FROM (SELECT 'submissions' AS kind, site_id, claim_id, submission_date AS day FROM submissions
      UNION ALL SELECT 'denials', site_id, claim_id, denial_day FROM denials)
LEFT JOIN (SELECT DISTINCT site_id, claim_id, claim_created_date, true AS known FROM claims) USING (site_id, claim_id)
WHERE problem IS NOT NULL
GROUP BY ALL
