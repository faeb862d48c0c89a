-- Every snapshot of a partner account, once for each snapshot of its owner on that day.
-- uses: account_snapshots
SELECT
    account.id AS accountid, snapshot_day, geo, msp_type, dynamicusage_tier,
    partner_consultant, partner_consultant_assigned_date,
    parentid AS parent_id,
    account.name AS msp_company_name,
    nebula_account_id AS parent_nebula_account_id,
    owner.name AS owner_name,
    mspbillingtype AS account_billing_type,
    partner_tier1 AS partner_tier
FROM account_snapshots AS account
LEFT JOIN sf_user_cds_history AS owner
    ON owner.id = ownerid AND owner.cds_history_insert_ts::DATE = snapshot_day
WHERE partner_type = 'MSP'
