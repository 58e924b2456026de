SELECT claim_id, denial_day, resubmitted_on, (resubmitted_on - denial_day)::INT AS days_to_resubmit,
       max(denial_day) OVER (PARTITION BY claim_id) >= resubmitted_on AS denied_again
FROM (
    SELECT claim_id, denial_day, min(submission_date) FILTER (submission_date > denial_day) AS resubmitted_on
    FROM denials LEFT JOIN submissions USING (claim_id)
    WHERE claim_id IS NOT NULL AND denial_day IS NOT NULL
    GROUP BY claim_id, denial_day
)
