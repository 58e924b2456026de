-- needs: run_files, csv_cells, column_types
WITH winners AS (
    SELECT file_id, site_id, run_date,
           CASE WHEN contains(first_cell, 'Denials') THEN 'denials' ELSE 'submissions' END AS report
    FROM report_files JOIN faults USING (file_id)
    WHERE fault IS NULL AND regexp_matches(first_cell, 'Denials|Submission')
    QUALIFY row_number() OVER (PARTITION BY site_id, run_date, report ORDER BY modified_at DESC, file_name DESC) = 1
), numbers AS (
    SELECT *, try_cast(trim(nulled, $WHITESPACE) AS DOUBLE)::VARCHAR AS shortest,
           regexp_extract(shortest, '^-?') AS sign,
           regexp_replace(shortest, '^-|\.|e.*', '', 'g') AS digits,
           try_cast(regexp_extract(shortest, 'e(.*)', 1) AS INT) AS exponent,
           bool_or(shortest IN ('inf', '-inf')) OVER (PARTITION BY file_id, position) AS overflows
    FROM winners JOIN data_cells USING (file_id) JOIN column_types USING (file_id, position)
)
SELECT site_id, run_date, report AS kind, file_id,
       list(CASE WHEN column_type = 'string' OR overflows OR nulled IS NULL THEN nulled
                 WHEN column_type = 'integer' THEN trim(nulled, $WHITESPACE)::BIGINT::VARCHAR
                 WHEN column_type = 'boolean' THEN upper(nulled[1]) || lower(nulled[2:])
                 WHEN exponent IS NULL THEN shortest
                 WHEN exponent < 0 THEN sign || '0.' || repeat('0', -exponent - 1) || digits
                 ELSE sign || rpad(digits, exponent + 1, '0') || '.0' END ORDER BY position) AS cells
FROM numbers
GROUP BY site_id, run_date, report, file_id, row_no
