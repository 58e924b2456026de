SELECT claim_id, first_value(claim_id) OVER (service ORDER BY claim_created_date NULLS LAST, claim_id) AS first_claim_id,
       count(*) OVER service AS group_size, total_charge
FROM (SELECT DISTINCT *, trim(procedure_code, $WHITESPACE) AS code FROM claims)
WHERE replaces_claim_id IS NULL AND patient_id IS NOT NULL AND date_of_service IS NOT NULL AND code NOT IN $NULL_TOKENS
WINDOW service AS (PARTITION BY site_id, patient_id, date_of_service, code)
QUALIFY claim_id <> first_claim_id
