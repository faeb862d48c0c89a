-- The moves of deals from stage to stage.
-- uses: deal_snapshots
WITH states AS (
    SELECT DISTINCT ON (id, snapshot_day) id, snapshot_day, stagename
    FROM deal_snapshots
    WHERE stagename <> ''
    ORDER BY cds_history_insert_ts DESC, stagename DESC
),
stays AS (
    FROM states
    QUALIFY stagename IS DISTINCT FROM lag(stagename) OVER (PARTITION BY id ORDER BY snapshot_day)
)
SELECT
    stay.stagename AS from_stage,
    following.stagename AS to_stage,
    count(*) AS move_count,
    count(DISTINCT stay.id) AS deal_count,
    avg(following.snapshot_day - stay.snapshot_day) AS mean_days,
    max(following.snapshot_day - stay.snapshot_day) AS max_days
FROM stays AS stay
ASOF JOIN stays AS following
    ON stay.id = following.id AND stay.snapshot_day < following.snapshot_day
GROUP BY ALL
