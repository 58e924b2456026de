-- needs: run_files, csv_cells, cleaned_rows, typed_rows, daily_claims
WITH exported AS (
    SELECT site_id, run_date, claim_id, true AS is_exported, max(total_charge) AS export_charge
    FROM typed_rows JOIN claims_runs USING (site_id, run_date)
    WHERE is_newest AND kind = 'claims' AND claim_id IS NOT NULL
    GROUP BY site_id, run_date, claim_id
), expected AS (
    SELECT DISTINCT site_id, run_date, claim_id, true AS is_expected, total_charge AS source_charge
    FROM claims JOIN claims_runs USING (site_id)
    WHERE is_newest AND claim_created_date BETWEEN DATE '2023-01-01' AND run_date - 1
)
SELECT site_id, run_date, claim_id,
       CASE WHEN is_exported IS NULL THEN 'not_exported' WHEN is_expected IS NULL THEN 'not_in_source'
            WHEN export_charge IS DISTINCT FROM source_charge THEN 'charge_differs' END AS problem,
       export_charge, source_charge
FROM exported FULL JOIN expected USING (site_id, run_date, claim_id)
WHERE problem IS NOT NULL
