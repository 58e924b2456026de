column_types AS (
    SELECT file_id, position, column_name,
           CASE WHEN count(row_no) = 0 THEN 'string'
                WHEN count(*) FILTER (regexp_full_match(nulled, '[ \t-\r]*[+-]?[0-9]{1,18}[ \t-\r]*')) = count(*) THEN 'integer'
                WHEN count(*) FILTER (regexp_full_match(
                    nulled, '[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*')) = count(nulled) THEN 'float'
                WHEN count(*) FILTER (lower(nulled) IN ('true', 'false')) = count(nulled) THEN 'boolean'
                ELSE 'string' END AS column_type,
           count(nulled) AS non_null
    FROM headers LEFT JOIN data_cells USING (file_id, position, column_name)
    GROUP BY file_id, position, column_name
)
