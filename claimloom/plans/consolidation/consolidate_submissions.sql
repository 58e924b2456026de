-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, nullif(r['claim_id'], '') AS claim_id,
       nullif(r['claim_created_date'], '') AS claim_created_date, nullif(r['submission_date'], '') AS submission_date,
       nullif(r['batch_no'], '') AS batch_no, nullif(r['electronic'], '') AS electronic
FROM cleaned_rows
WHERE kind = 'submissions'
