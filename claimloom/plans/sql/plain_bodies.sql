bodies AS (
    SELECT file_id, raw_content, regexp_replace(try(decode(raw_content)), '^\x{FEFF}', '') AS body FROM plain_files
)
