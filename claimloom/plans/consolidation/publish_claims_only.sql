-- needs: run_files, csv_cells
SELECT site_id, run_date, r['claim_id'] AS claim_id, r['patient_id'] AS patient_id,
       r['claim_created_date'] AS claim_created_date, r['date_of_service'] AS date_of_service,
       r['procedure_code'] AS procedure_code, r['status'] AS status, r['total_charge'] AS total_charge,
       r['note'] AS note, r['payer'] AS payer
FROM uncleaned_rows JOIN (
    SELECT file_id, site_id, run_date FROM run_files JOIN faults USING (file_id)
    WHERE csv_cell = 'Scale_data_report'
    QUALIFY count(fault) OVER (PARTITION BY site_id, run_date) = 0
) USING (file_id)
