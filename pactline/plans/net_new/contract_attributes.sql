-- Contracts and uncontracted deals with their account's type, tier and region at the start.
-- uses: contract_base, uncontracted_deals, first_filled_account_type, account_snapshots
SELECT DISTINCT
    link.*,
    CASE
        WHEN filled.account_id IS NOT NULL THEN filled.msp_type
        WHEN effective.msp_type <> '' THEN effective.msp_type
        ELSE started.msp_type
    END AS msp_type_new,
    if(
        contains(lower(msp_type_new), 'child'),
        ifnull(filled.dynamicusage_tier, 'Registered'),
        effective.partner_tier1
    ) AS partner_tier,
    effective.geo
FROM (FROM contract_base UNION ALL BY NAME FROM uncontracted_deals) AS link
LEFT JOIN first_filled_account_type AS filled ON filled.account_id = sf_account_id
LEFT JOIN account_snapshots AS effective
    ON effective.id = sf_account_id AND effective.load_day = effective_startdate
LEFT JOIN account_snapshots AS started
    ON started.id = sf_account_id AND started.snapshot_day = contract_startdate
