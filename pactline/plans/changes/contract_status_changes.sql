-- Every change of a contract's status.
-- uses: contract_snapshots
WITH states AS (
    SELECT DISTINCT ON (id, snapshot_day) id, snapshot_day, status, sub_status
    FROM contract_snapshots
    ORDER BY cds_history_insert_ts DESC, status DESC, sub_status DESC
),
beginnings AS (
    FROM states
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY snapshot_day)
)
SELECT
    id AS contract_id,
    snapshot_day AS change_day,
    lag(status) OVER timeline AS old_status,
    status AS new_status,
    sub_status AS new_sub_status,
    snapshot_day - lag(snapshot_day) OVER timeline AS days_in_old_status
FROM beginnings
WINDOW timeline AS (PARTITION BY id ORDER BY snapshot_day)
QUALIFY row_number() OVER timeline > 1
