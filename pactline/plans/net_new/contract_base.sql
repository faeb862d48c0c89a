-- The reportable contracts, one row per first order.
-- uses: contract_effective_dates, first_activated_orders, owned_accounts, owned_deals
SELECT
    contract_id, orderid, sf_account_id, parentid, partner_type, opportunity_id,
    account_owner_name, opportunity_owner_name, contract_name, status, sub_status, mspbillingtype,
    effective_startdate, contract_startdate, contract_enddate,
    lag(sub_status) OVER by_number AS previous_substatus
FROM contract_effective_dates
JOIN typed_contracts ON id = contract_id
LEFT JOIN first_activated_orders USING (contract_id)
LEFT JOIN owned_accounts USING (sf_account_id)
LEFT JOIN owned_deals USING (opportunity_id)
WHERE (test_account OR is_usage OR end_text < '2020-07-01') IS NOT TRUE
WINDOW by_number AS (
    PARTITION BY sf_account_id ORDER BY number NULLS LAST, contract_id, orderid NULLS LAST
)
