-- needs: plain_bodies, csv_cells
WITH merged AS (
    SELECT file_id, site_id, file_name, n_records FROM plain_files JOIN faults USING (file_id)
    QUALIFY count(fault) OVER (PARTITION BY site_id) = 0
)
SELECT column_name, row_number() OVER (ORDER BY first_seen)::INT AS position, 'string' AS column_type,
       (SELECT sum(n_records) FROM merged)::BIGINT AS n_rows, non_null
FROM (
    SELECT column_name, min((site_id, file_name, position)) AS first_seen, count(nulled) AS non_null
    FROM merged JOIN headers USING (file_id) LEFT JOIN data_cells USING (file_id, position, column_name)
    GROUP BY column_name
)
