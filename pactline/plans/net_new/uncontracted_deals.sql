-- Activated orders of won new partner business that have no contract.
-- uses: typed_orders, owned_accounts, owned_deals
SELECT
    id AS orderid, sf_account_id, opportunity_id, parentid, partner_type,
    account_billing_type AS mspbillingtype, account_owner_name, opportunity_owner_name,
    activated_date AS effective_startdate, effective_date AS contract_startdate
FROM typed_orders
JOIN owned_deals ON opportunity_id = opportunityid AND is_new_win AND closes_on < effective_date
JOIN owned_accounts ON sf_account_id = deal_account AND partner_type = 'MSP'
WHERE status = 'Activated' AND coalesce(contract_id, '') = '' AND effective_date > DATE '2021-01-31'
