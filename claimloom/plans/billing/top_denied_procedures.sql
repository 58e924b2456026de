SELECT payer_id, row_number() OVER (PARTITION BY payer_id ORDER BY n_claims DESC, procedure_code)::INT AS place,
       procedure_code, n_claims
FROM (
    SELECT payer_id, procedure_code, count(DISTINCT claim_id) AS n_claims
    FROM (SELECT payer_id, claim_id, trim(unnest(procedure_codes), $WHITESPACE) AS procedure_code FROM denials)
    WHERE claim_id IS NOT NULL AND procedure_code NOT IN $NULL_TOKENS
    GROUP BY ALL
)
QUALIFY place <= 5
