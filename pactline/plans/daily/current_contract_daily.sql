-- Each partner's current contract on every snapshot day.
-- uses: judged_snapshots, partner_snapshots, first_activated_orders
SELECT DISTINCT
    snapshot_day AS cds_insert_date, id AS contract_id, contract.accountid AS sf_account_id, status,
    starts_on AS latest_contract_start_date, expires_on AS latest_contract_end_date,
    cancelled_on AS date_of_cancellation, createddate, currencyisocode, paymentmethod, paymentterms,
    name AS contract_name, parent_id, msp_company_name, parent_nebula_account_id, owner_name,
    if(mspbillingtype <> '', mspbillingtype, account_billing_type) AS mspbillingtype1,
    geo, partner_consultant, partner_consultant_assigned_date, msp_type, dynamicusage_tier,
    partner_tier, orderid, contract_rank
FROM judged_snapshots AS contract
JOIN partner_snapshots USING (accountid, snapshot_day)
LEFT JOIN first_activated_orders AS first_order ON first_order.contract_id = id
WHERE contract_rank = 1
