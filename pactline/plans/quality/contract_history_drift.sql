-- Where current contracts disagree with their latest snapshots.
-- uses: typed_contracts
WITH latest AS (
    SELECT DISTINCT ON (id) *
    FROM sf_contract_cds_history
    ORDER BY
        cds_history_insert_ts DESC, accountid DESC, status DESC, sub_status DESC,
        startdate DESC, enddate DESC, date_of_cancellation DESC
),
cells AS (
    SELECT
        id AS contract_id,
        to_json(now) AS one,
        to_json(was) AS two,
        unnest([
            'accountid', 'status', 'sub_status', 'startdate', 'enddate', 'date_of_cancellation'
        ]) AS finding
    FROM typed_contracts AS now
    JOIN latest AS was USING (id)
)
SELECT
    contract_id,
    finding,
    nullif(one ->> finding, '') AS current_value,
    nullif(two ->> finding, '') AS snapshot_value
FROM cells
WHERE current_value IS DISTINCT FROM snapshot_value
UNION ALL
SELECT id, 'only_current', NULL, NULL
FROM typed_contracts ANTI JOIN latest USING (id)
WHERE status = 'Activated'
UNION ALL
SELECT id, 'only_history', NULL, NULL FROM latest ANTI JOIN typed_contracts USING (id)
