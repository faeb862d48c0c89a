-- The distinct pending orders of each snapshot day.
-- uses: pending_order_snapshots
SELECT DISTINCT snapshot_day, id AS orderid, accountid, opportunityid, effective_date
FROM pending_order_snapshots
