-- The snapshot days of each ended contract within and past its grace period.
-- uses: contract_snapshots
SELECT
    id AS contract_id,
    ends_on AS end_date,
    cutoff::DATE AS cutoff_date,
    count(DISTINCT snapshot_day) FILTER (cds_insert_ts <= cutoff) AS days_in_grace,
    max(snapshot_day) FILTER (cds_insert_ts <= cutoff) AS last_day_in_grace,
    count(DISTINCT snapshot_day) - days_in_grace AS days_past_grace
FROM (SELECT *, ends_on + INTERVAL 2 MONTH AS cutoff FROM contract_snapshots)
WHERE status IN ('Cancelled', 'Expired') AND ends_on IS NOT NULL
GROUP BY id, ends_on, cutoff
