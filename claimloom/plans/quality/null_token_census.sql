-- needs: run_files, csv_cells, cleaned_rows
SELECT kind, column_name, token, count(*) FILTER (cell = token) AS n_nulled, count(*) FILTER (cell <> token) AS n_survived
FROM (SELECT *, trim(cell, $WHITESPACE) AS token FROM data_cells) JOIN routed_files USING (file_id)
WHERE token IN $NULL_TOKENS
GROUP BY ALL
