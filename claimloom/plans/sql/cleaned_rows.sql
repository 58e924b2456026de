routed_files AS (
    SELECT * EXCLUDE (raw_content) FROM report_files JOIN faults USING (file_id) WHERE fault IS NULL AND kind IS NOT NULL
),
kept_records AS (
    SELECT file_id, min(row_no) AS row_no
    FROM (SELECT file_id, row_no, list(nulled ORDER BY position) AS record FROM data_cells GROUP BY ALL)
    GROUP BY file_id, record
),
cleaned_cells AS (
    SELECT file_id, site_id, run_date, kind, row_no, position, column_name, nulled, trim(nulled, $WHITESPACE) AS value
    FROM data_cells JOIN kept_records USING (file_id, row_no) JOIN routed_files USING (file_id)
),
-- r maps each column name to the row's cleaned text.
cleaned_rows AS (
    SELECT *, CASE WHEN regexp_full_match(r['claim_id'], '[0-9]{1,18}') THEN r['claim_id']::BIGINT END AS claim_id
    FROM (SELECT file_id, row_no, map_from_entries(list((column_name, value))) AS r FROM cleaned_cells GROUP BY ALL)
    JOIN routed_files USING (file_id)
),
cleaned_files AS (
    SELECT routed_files.*, coalesce(n, 0) AS n_rows
    FROM routed_files LEFT JOIN (SELECT file_id, count(*) AS n FROM kept_records GROUP BY file_id) USING (file_id)
)
