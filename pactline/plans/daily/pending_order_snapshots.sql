-- Every same-day combination of a waiting order, its won deal and its partner account.
-- uses: order_snapshots, deal_snapshots, partner_snapshots
SELECT waiting.*, partner.* EXCLUDE (accountid, snapshot_day)
FROM order_snapshots AS waiting
JOIN partner_snapshots AS partner USING (accountid, snapshot_day)
JOIN deal_snapshots AS deal ON deal.id = opportunityid AND deal.snapshot_day = waiting.snapshot_day
WHERE effective_date > greatest(waiting.snapshot_day, DATE '2021-01-31')
  AND status = 'Activated'
  AND closes_on < effective_date
  AND stagename IN ('Closed Won', 'Closed Won-Finance')
  AND type = 'New Business'
