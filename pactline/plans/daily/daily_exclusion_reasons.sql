-- Per day, how many contract snapshots meet each fate.
-- uses: judged_snapshots
SELECT
    snapshot_day,
    coalesce(failure, if(contract_rank = 1, 'current', 'outranked')) AS outcome,
    count(*) AS row_count,
    count(DISTINCT id) AS contract_count
FROM judged_snapshots
GROUP BY ALL
