-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, r['denial_type'] AS denial_type, r['procedure_codes'] AS procedure_codes, r['claim_id'] AS claim_id,
       r['patient_id'] AS patient_id, r['denial_day'] AS denial_day, r['date_of_service'] AS date_of_service,
       r['total_charge'] AS total_charge, r['denial_level'] AS denial_level, min(run_date) AS first_run
FROM cleaned_rows
WHERE kind = 'denials'
GROUP BY ALL
