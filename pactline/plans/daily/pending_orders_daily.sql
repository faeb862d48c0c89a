-- For every snapshot day, the partner orders that are won but not yet effective.
-- uses: pending_order_snapshots
SELECT
    snapshot_day AS cds_insert_date, accountid AS sf_account_id,
    effective_date AS latest_contract_start_date, currencyisocode,
    payment_method AS paymentmethod, sbqq__paymentterm AS paymentterms,
    parent_id, msp_company_name, parent_nebula_account_id, owner_name,
    if(msp_billing_type <> '', msp_billing_type, account_billing_type) AS mspbillingtype1,
    geo, partner_consultant, partner_consultant_assigned_date, msp_type, dynamicusage_tier,
    partner_tier, id AS orderid
FROM pending_order_snapshots
