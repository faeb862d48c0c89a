-- Each contract with its account's last snapshot on or before its start.
-- uses: typed_contracts, account_snapshots
SELECT DISTINCT ON (contract.id)
    contract.id AS contract_id, accountid, start_date, snapshot_day,
    start_date - snapshot_day AS age_days, msp_type, partner_tier1, geo
FROM typed_contracts AS contract
LEFT JOIN account_snapshots AS account ON account.id = accountid AND snapshot_day <= start_date
ORDER BY cds_history_insert_ts DESC, msp_type DESC, partner_tier1 DESC, geo DESC
