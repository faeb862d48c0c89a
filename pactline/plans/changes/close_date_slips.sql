-- Deals whose close date moved between snapshots.
-- uses: deal_snapshots
WITH states AS (
    SELECT DISTINCT ON (id, snapshot_day) id, snapshot_day, closes_on
    FROM deal_snapshots
    WHERE closes_on IS NOT NULL
    ORDER BY cds_history_insert_ts DESC, closes_on DESC
)
SELECT
    id AS opportunity_id,
    count(*) FILTER (closes_on > previous) AS times_later,
    count(*) FILTER (closes_on < previous) AS times_earlier,
    arg_min(closes_on, snapshot_day) AS first_close_date,
    arg_max(closes_on, snapshot_day) AS last_close_date,
    last_close_date - first_close_date AS net_slip_days,
    date_diff('month', first_close_date, last_close_date) <> 0 AS changed_month
FROM (SELECT *, lag(closes_on) OVER (PARTITION BY id ORDER BY snapshot_day) AS previous FROM states)
GROUP BY id
HAVING count(DISTINCT closes_on) > 1
