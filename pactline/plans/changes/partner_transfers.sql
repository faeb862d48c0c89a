-- Each change of a partner's parent, with the transfer contract that ends nearest to it.
-- uses: account_versions, typed_contracts
WITH moves AS (
    SELECT
        account_id,
        valid_from AS moved_on,
        lag(nullif(parentid, '')) OVER (PARTITION BY account_id ORDER BY valid_from) AS from_parentid,
        nullif(parentid, '') AS to_parentid
    FROM account_versions
    QUALIFY version_number > 1 AND partner_type = 'MSP' AND from_parentid IS DISTINCT FROM to_parentid
)
SELECT
    moves.*,
    CASE
        WHEN from_parentid IS NULL THEN 'direct_to_two_tier'
        WHEN to_parentid IS NULL THEN 'two_tier_to_direct'
        ELSE 'parent_switch'
    END AS direction,
    id AS contract_id,
    moved_on - end_date AS days_after_end
FROM moves
LEFT JOIN typed_contracts
    ON accountid = account_id
    AND end_date IS NOT NULL
    AND sub_status IN ('Moved to Direct to 2-Tier', 'Moved to 2-Tier to Direct', '2-Tier Parent Switch')
QUALIFY row_number() OVER (PARTITION BY account_id, moved_on ORDER BY abs(days_after_end), id) = 1
