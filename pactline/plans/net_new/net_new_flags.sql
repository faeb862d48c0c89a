-- Whether each reported contract or deal is net-new, and by which rule.
-- uses: decided_links
SELECT
    contract_id, orderid, msp_type_new, partner_tier, geo, sf_account_id, effective_startdate,
    rule_number, net_new_qualify
FROM decided_links
