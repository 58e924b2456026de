SELECT (3 - bit_count(grouping(payer_class, denial_type, denial_level)))::INT AS depth,
       payer_class, denial_type, denial_level, count(*) AS n_denials,
       coalesce(sum(total_charge), 0)::DECIMAL(38, 2) AS total_charge
FROM (
    SELECT labels[1] AS payer_class, labels[2] AS denial_type, labels[3] AS denial_level, total_charge
    FROM (
        SELECT total_charge,
               [CASE WHEN trim(cell, $WHITESPACE) NOT IN $NULL_TOKENS THEN lower(trim(cell, $WHITESPACE)) ELSE 'unknown' END
                FOR cell IN [payer_class, denial_type, denial_level]] AS labels
        FROM (SELECT DISTINCT * FROM denials) LEFT JOIN payers USING (payer_id)
    )
)
GROUP BY ROLLUP (payer_class, denial_type, denial_level)
HAVING count(*) > 0
