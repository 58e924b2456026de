SELECT site_id, denial_type, procedure_codes, claim_id, patient_id, denial_day, date_of_service, total_charge,
       denial_level
FROM denials
WHERE denial_day BETWEEN DATE '2023-01-01' AND DATE '2026-01-03'
