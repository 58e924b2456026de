-- needs: run_files, csv_cells, cleaned_rows
WITH contents AS (
    SELECT file_id, row_no,
           coalesce(list([column_name, value] ORDER BY column_name) FILTER (value IS NOT NULL), []) AS content
    FROM cleaned_cells GROUP BY file_id, row_no
), per_file AS (SELECT file_id, content, count(*) AS copies FROM contents GROUP BY ALL)
SELECT site_id, run_date, kind, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS by_trimming,
       count(content) - count(DISTINCT content) AS across_files, count(DISTINCT content) AS n_distinct
FROM routed_files LEFT JOIN per_file USING (file_id)
GROUP BY site_id, run_date, kind
