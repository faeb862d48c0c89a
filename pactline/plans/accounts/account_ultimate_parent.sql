-- The top company of every account.
-- uses: account_ancestors
WITH tops AS (
    FROM sf_account_cds WHERE (nullif(parentid, '') IN (SELECT id FROM sf_account_cds)) IS NOT TRUE
)
SELECT
    member AS account_id,
    max(tops.id) AS top_account_id,
    max(tops.name) AS top_account_name,
    if(top_account_id IS NULL, NULL, count(*) - 1) AS depth,
    CASE
        WHEN top_account_id IS NULL THEN 'loop'
        WHEN max(tops.parentid) <> '' THEN 'dangling'
        ELSE 'ok'
    END AS chain_state
FROM account_ancestors
LEFT JOIN tops ON tops.id = ancestor
GROUP BY member
