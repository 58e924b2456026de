-- needs: run_files, csv_cells, cleaned_rows, typed_rows
SELECT site_id, run_date, claim_id, patient_id, claim_created_date, date_of_service, total_charge,
       [bad FOR bad IN [
           CASE WHEN claim_id IS NULL THEN 'claim_id' END,
           CASE WHEN patient_id IS NULL AND r['patient_id'] <> '' THEN 'patient_id' END,
           CASE WHEN claim_created_date IS NULL AND r['claim_created_date'] <> '' THEN 'claim_created_date' END,
           CASE WHEN date_of_service IS NULL AND r['date_of_service'] <> '' THEN 'date_of_service' END,
           CASE WHEN total_charge IS NULL AND r['total_charge'] <> '' THEN 'total_charge' END
       ] IF bad IS NOT NULL] AS bad_columns
FROM typed_rows
WHERE kind = 'claims'
