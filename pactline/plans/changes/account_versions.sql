-- The account snapshots compacted into versions.
-- uses: account_snapshots
WITH states AS (
    SELECT DISTINCT ON (id, snapshot_day)
        id,
        snapshot_day,
        struct_pack(
            parentid, ownerid, partner_type, msp_type, dynamicusage_tier, partner_tier1, geo
        ) AS state
    FROM account_snapshots
    ORDER BY
        cds_history_insert_ts DESC, parentid DESC, ownerid DESC, partner_type DESC, msp_type DESC,
        dynamicusage_tier DESC, partner_tier1 DESC, geo DESC
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY snapshot_day) AS new
    FROM states
),
numbered AS (
    SELECT *, count(*) FILTER (new) OVER (PARTITION BY id ORDER BY snapshot_day) AS version_number
    FROM marked
),
versions AS (
    SELECT id, version_number, state, min(snapshot_day) AS valid_from, count(*) AS days_seen
    FROM numbered
    GROUP BY ALL
)
SELECT
    id AS account_id, version_number, valid_from,
    lead(valid_from) OVER (PARTITION BY id ORDER BY version_number) - 1 AS valid_to,
    days_seen, state.*
FROM versions
