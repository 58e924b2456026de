-- Landed files in a folder that is a date, with the readings of their first line.
run_files AS (
    SELECT *,
           file_name LIKE '%.csv' AS is_report,
           CASE WHEN contains(title, 'Scale_data_report') THEN 'claims'
                WHEN contains(title, 'Denials') THEN 'denials'
                WHEN contains(title, 'Submission') THEN 'submissions' END AS kind
    FROM (
        SELECT *,
               trim(string_split(string_split(banner, ',')[1], ':')[-1], $WHITESPACE) AS title,
               string_split(trim(banner, $WHITESPACE), ',')[1] AS first_cell,
               trim(CASE WHEN banner NOT LIKE '"%' THEN string_split(banner, ',')[1]
                         WHEN NOT regexp_full_match(banner, '"(?:[^"]|"")*')
                         THEN replace(regexp_extract(banner, '^"((?:[^"]|"")*)', 1), '""', '"')
                              || regexp_extract(banner, '^"(?:[^"]|"")*"([^,]*)', 1) END, $WHITESPACE) AS csv_cell
        FROM (
            SELECT *,
                   try_strptime(folder, '%m%d%Y')::DATE AS run_date,
                   CASE WHEN hex(raw_content) NOT IN ('', 'EFBBBF') THEN
                       try(decode(unhex(regexp_extract(hex(raw_content), '^(?:EFBBBF)?((?:..)*?)(?:0A|0D|$)', 1))))
                   END AS banner
            FROM landed_files
            WHERE regexp_full_match(folder, '[0-9]{8}')
        )
        WHERE run_date IS NOT NULL
    )
),
report_files AS (SELECT * FROM run_files WHERE is_report),
bodies AS (
    SELECT file_id, raw_content, regexp_replace(try(decode(raw_content)), '^[^\r\n]*', '') AS body
    FROM run_files
    WHERE lower(file_name) LIKE '%.csv'
)
