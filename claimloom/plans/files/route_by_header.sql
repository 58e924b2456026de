-- needs: run_files, csv_cells
WITH readable AS (
    SELECT file_id, title, kind, list(column_name ORDER BY column_name) AS names
    FROM report_files JOIN headers USING (file_id) GROUP BY ALL
), compared AS (
    SELECT a.file_id, a.title, b.kind,
           coalesce(len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names)), 0) AS similarity
    FROM readable a LEFT JOIN (SELECT DISTINCT kind, names FROM readable WHERE kind IS NOT NULL) b ON true
    WHERE a.kind IS NULL
)
SELECT file_id, title, CASE WHEN similarity >= 0.5 THEN kind END AS suggested_kind, similarity
FROM compared
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY similarity DESC, kind) = 1
