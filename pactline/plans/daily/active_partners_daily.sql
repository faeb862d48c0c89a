-- Active, in-grace and pending partners per day, region and billing type.
-- uses: daily_contract_history
WITH accounts AS (
    SELECT
        cds_insert_date,
        if(geo <> '', geo, 'Unknown') AS geo,
        if(mspbillingtype1 <> '', mspbillingtype1, 'Unknown') AS billing_type,
        sf_account_id,
        count(*) FILTER (status = 'Activated') > 0 AS is_active,
        count(contract_id) > 0 AS has_contract
    FROM daily_contract_history
    GROUP BY ALL
)
SELECT
    cds_insert_date, geo, billing_type,
    count(*) FILTER (is_active) AS active_accounts,
    count(*) FILTER (has_contract AND NOT is_active) AS grace_accounts,
    count(*) FILTER (NOT has_contract) AS pending_accounts
FROM accounts
GROUP BY ALL
