-- Accounts and activated contracts in each account's family.
-- uses: account_ancestors
SELECT
    ancestor AS account_id,
    count(DISTINCT member) AS family_accounts,
    count(DISTINCT id) FILTER (member = ancestor) AS own_contracts,
    count(DISTINCT id) AS family_contracts,
    count(DISTINCT accountid) AS family_active_accounts
FROM account_ancestors
LEFT JOIN sf_contract_cds ON accountid = member AND status = 'Activated'
GROUP BY ancestor
