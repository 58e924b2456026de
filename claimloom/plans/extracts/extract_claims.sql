SELECT claim_id, site_id, patient_id, payer_id, claim_created_date, date_of_service, procedure_code, status,
       total_charge, note
FROM claims
WHERE claim_created_date BETWEEN DATE '2025-07-01' AND DATE '2026-01-03'
