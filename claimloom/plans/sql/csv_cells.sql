-- From bodies(file_id, raw_content, body) to faults, headers and the cells of readable files.
-- A token is a cell together with the comma or line end after it.
tokens AS (
    SELECT file_id, token_no, token,
           count(*) FILTER (token NOT LIKE '%,') OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM (
        SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS token_no
        FROM (SELECT file_id, regexp_extract_all(body || chr(10), '(?:"(?:[^"]|"")*"?)?[^,\r\n]*[,\r\n]?') AS found
              FROM bodies)
    )
),
raw_cells AS (
    SELECT file_id,
           dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
           position,
           regexp_full_match(token, '"(?:[^"]|"")*') AS unfinished,
           CASE WHEN token LIKE '"%'
                THEN replace(regexp_extract(token, '^"((?:[^"]|"")*)', 1), '""', '"')
                     || regexp_extract(token, '^"(?:[^"]|"")*"?([^,\r\n]*)', 1)
                ELSE token[:-2] END AS cell
    FROM (SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY token_no)::INT AS position FROM tokens)
    WHERE NOT (position = 1 AND regexp_full_match(token, '[ \t]*[\r\n]?'))
),
faults AS (
    SELECT file_id,
           CASE WHEN hex(raw_content) IN ('', 'EFBBBF') THEN 'empty'
                WHEN body IS NULL THEN 'encoding'
                WHEN unfinished THEN 'open_quote'
                WHEN width IS NULL THEN 'no_header'
                WHEN widest > width THEN 'long_row' END AS fault,
           n_records
    FROM bodies LEFT JOIN (
        SELECT file_id, bool_or(unfinished) AS unfinished, max(position) FILTER (row_no = 0) AS width,
               max(position) AS widest, max(row_no) AS n_records
        FROM raw_cells GROUP BY file_id
    ) USING (file_id)
),
headers AS (
    SELECT file_id, position, label || CASE WHEN earlier > 0 THEN '.' || earlier ELSE '' END AS column_name
    FROM (
        SELECT file_id, position, label, row_number() OVER (PARTITION BY file_id, label ORDER BY position) - 1 AS earlier
        FROM (SELECT *, CASE WHEN cell = '' THEN 'Unnamed: ' || (position - 1) ELSE cell END AS label
              FROM raw_cells JOIN faults USING (file_id) WHERE row_no = 0 AND fault IS NULL)
    )
),
data_cells AS (
    SELECT file_id, row_no, position, column_name, cell, CASE WHEN cell NOT IN $NULL_TOKENS THEN cell END AS nulled
    FROM (SELECT file_id, row_no FROM raw_cells WHERE row_no > 0 AND position = 1)
    JOIN headers USING (file_id)
    LEFT JOIN raw_cells USING (file_id, row_no, position)
),
uncleaned_rows AS (
    SELECT file_id, row_no, map_from_entries(list((column_name, nulled))) AS r FROM data_cells GROUP BY ALL
)
