WITH RECURSIVE links AS (
    SELECT DISTINCT claim_id,
           CASE WHEN replaces_claim_id < claim_id AND replaces_claim_id IN (SELECT claim_id FROM claims)
                THEN replaces_claim_id END AS parent
    FROM claims
), family AS (
    SELECT claim_id, claim_id AS root_claim_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.claim_id, root_claim_id, depth + 1 FROM links JOIN family ON links.parent = family.claim_id
)
SELECT *, count(*) OVER (PARTITION BY root_claim_id) AS family_size FROM family
