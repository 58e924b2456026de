-- needs: plain_bodies, csv_cells
SELECT site_id, r['claim_id'] AS claim_id, r['patient_id'] AS patient_id,
       r['claim_created_date'] AS claim_created_date, r['date_of_service'] AS date_of_service,
       r['procedure_code'] AS procedure_code, r['status'] AS status, r['total_charge'] AS total_charge,
       r['note'] AS note, r['payer'] AS payer
FROM uncleaned_rows JOIN plain_files USING (file_id)
WHERE site_id NOT IN (SELECT site_id FROM plain_files JOIN faults USING (file_id) WHERE fault IS NOT NULL)
