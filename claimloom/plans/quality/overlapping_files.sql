-- needs: run_files, csv_cells, cleaned_rows
WITH ids AS (
    SELECT *, count(*) OVER (PARTITION BY file_id) AS n_ids
    FROM (SELECT DISTINCT file_id, site_id, run_date, claim_id FROM cleaned_rows WHERE kind = 'claims' AND claim_id IS NOT NULL)
)
SELECT a.file_id AS file_a, b.file_id AS file_b, site_id, run_date, count(*) AS n_shared,
       count(*) / (a.n_ids + b.n_ids - count(*)) AS overlap
FROM ids a JOIN ids b USING (site_id, run_date, claim_id)
WHERE a.file_id < b.file_id
GROUP BY a.file_id, b.file_id, site_id, run_date, a.n_ids, b.n_ids
