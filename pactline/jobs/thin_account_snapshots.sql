-- The distinct account snapshots of month ends and of the running month.
-- uses: account_snapshots
SELECT DISTINCT * EXCLUDE (load_day)
FROM account_snapshots
WHERE dayofmonth(snapshot_day + 1) = 1 OR date_diff('month', snapshot_day, DATE '2021-05-12') = 0
