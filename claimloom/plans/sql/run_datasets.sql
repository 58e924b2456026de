-- What each run's files of one kind add up to.
run_datasets AS (
    SELECT site_id, run_date,
           CASE kind WHEN 'claims' THEN 'full_data_claims.parquet' WHEN 'denials' THEN 'denials_report.csv'
                     ELSE 'claim_submission_date.csv' END AS object_name,
           list_sort(list_distinct(flatten(list(names)))) AS column_names,
           sum(n_rows)::BIGINT AS n_rows, coalesce(sum(n_chars), 0)::BIGINT AS n_chars
    FROM cleaned_files
    JOIN (SELECT file_id, list(column_name) AS names FROM headers GROUP BY file_id) USING (file_id)
    LEFT JOIN (SELECT file_id, sum(length(value)) AS n_chars FROM cleaned_cells GROUP BY file_id) USING (file_id)
    GROUP BY site_id, run_date, kind
)
