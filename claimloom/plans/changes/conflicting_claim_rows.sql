-- needs: run_files, csv_cells, cleaned_rows
SELECT site_id, run_date, claim_id, count(*) AS n_rows, count(DISTINCT file_id) AS n_files,
       count(DISTINCT [r['status'], r['total_charge']]) AS n_versions,
       list_sort(list_distinct(list(r['status']))) AS statuses
FROM cleaned_rows
WHERE kind = 'claims' AND claim_id IS NOT NULL
GROUP BY site_id, run_date, claim_id
HAVING n_versions > 1
