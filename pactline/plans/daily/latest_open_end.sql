-- Per started contract and day, the latest end among its account's contracts of the same status.
-- uses: contract_snapshots
SELECT DISTINCT
    id AS contract_id,
    snapshot_day,
    max(if(enddate <> '', ifnull(override_date::VARCHAR, enddate), '2100-01-01'))
        OVER (PARTITION BY snapshot_day, accountid, status) AS max_end_dt
FROM contract_snapshots
LEFT JOIN manual_overrides ON kind = 'max_end' AND record_id = accountid
WHERE starts_on <= load_day AND created_on <= load_day AND sub_status <> 'Converted to Evergreen'
