-- Cleaned rows with their well-formed ids, dates and amounts.
typed_rows AS (
    SELECT *,
           try_cast(regexp_extract(r['patient_id'], '^[0-9]{1,18}$') AS BIGINT) AS patient_id,
           try_cast(regexp_extract(r['total_charge'], '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS total_charge,
           days[1] AS claim_created_date, days[2] AS date_of_service, days[3] AS submission_date, days[4] AS denial_day
    FROM (
        SELECT *, [try_strptime(regexp_extract(cell, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$'), '%m/%d/%Y')::DATE
                   FOR cell IN [r['claim_created_date'], r['date_of_service'], r['submission_date'], r['denial_day']]] AS days
        FROM cleaned_rows
    )
)
