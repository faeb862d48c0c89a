-- Snapshots and distinct contracts per snapshot day and status.
-- uses: contract_snapshots
SELECT
    snapshot_day,
    if(status <> '', status, 'Unknown') AS status,
    count(*) AS row_count,
    count(DISTINCT id) AS contract_count,
    count(*) FILTER (load_day < snapshot_day) AS stale_rows,
    max(cds_insert_ts) AS latest_load
FROM contract_snapshots
GROUP BY ALL
