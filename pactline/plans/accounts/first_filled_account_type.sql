-- Each account's type and usage tier on the first day on which both were filled.
-- uses: account_snapshots
SELECT DISTINCT id AS account_id, msp_type, dynamicusage_tier, snapshot_day AS first_day
FROM account_snapshots
WHERE msp_type <> '' AND dynamicusage_tier <> ''
QUALIFY snapshot_day = min(snapshot_day) OVER (PARTITION BY id)
