-- The contract snapshots that pass all tests, with their ranks.
-- uses: judged_snapshots
SELECT DISTINCT id AS contract_id, accountid, snapshot_day, load_day, status, contract_rank
FROM judged_snapshots
WHERE failure IS NULL
