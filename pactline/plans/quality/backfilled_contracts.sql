-- Contracts written into loads from before their creation.
-- uses: contract_snapshots
SELECT
    id AS contract_id,
    max(created_on) AS created_date,
    min(load_day) AS first_load_day,
    max(load_day) AS last_load_day,
    count(DISTINCT load_day) AS backfilled_days,
    max(created_on - load_day) AS max_days_ahead
FROM contract_snapshots
WHERE created_on > load_day
GROUP BY id
