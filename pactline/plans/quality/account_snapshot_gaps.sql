-- The runs of days between two of an account's snapshots.
-- uses: account_snapshots
WITH gaps AS (
    SELECT
        id AS account_id,
        snapshot_day + 1 AS gap_start,
        lead(snapshot_day) OVER (PARTITION BY id ORDER BY snapshot_day) - 1 AS gap_end
    FROM account_snapshots
    QUALIFY gap_start <= gap_end
)
SELECT
    gaps.*,
    gap_end - gap_start + 1 AS gap_days,
    gap_end - gap_start + 1 - count(snapshot_day) AS outage_days
FROM gaps
LEFT JOIN (SELECT DISTINCT snapshot_day FROM account_snapshots)
    ON snapshot_day BETWEEN gap_start AND gap_end
GROUP BY account_id, gap_start, gap_end
