-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, nullif(r['denial_type'], '') AS denial_type,
       nullif(r['procedure_codes'], '') AS procedure_codes, nullif(r['claim_id'], '') AS claim_id,
       nullif(r['patient_id'], '') AS patient_id, nullif(r['denial_day'], '') AS denial_day,
       nullif(r['date_of_service'], '') AS date_of_service, nullif(r['total_charge'], '') AS total_charge,
       nullif(r['denial_level'], '') AS denial_level, nullif(r['reason'], '') AS reason
FROM cleaned_rows
WHERE kind = 'denials'
