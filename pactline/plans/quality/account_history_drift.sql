-- Where current accounts disagree with their latest snapshots.
WITH latest AS (
    SELECT DISTINCT ON (id) *
    FROM sf_account_cds_history
    ORDER BY
        cds_history_insert_ts DESC,
        parentid DESC, name DESC, ownerid DESC, partner_type DESC, mspbillingtype DESC
),
cells AS (
    SELECT
        id AS account_id,
        unnest(['parentid', 'name', 'ownerid', 'partner_type', 'mspbillingtype']) AS finding,
        unnest([now.parentid, now.name, now.ownerid, now.partner_type, now.mspbillingtype]) AS one,
        unnest([was.parentid, was.name, was.ownerid, was.partner_type, was.mspbillingtype]) AS two
    FROM sf_account_cds AS now
    JOIN latest AS was USING (id)
)
SELECT account_id, finding, nullif(one, '') AS current_value, nullif(two, '') AS snapshot_value
FROM cells
WHERE current_value IS DISTINCT FROM snapshot_value
UNION ALL
SELECT id, 'only_current', NULL, NULL FROM sf_account_cds ANTI JOIN latest USING (id)
UNION ALL
SELECT id, 'only_history', NULL, NULL FROM latest ANTI JOIN sf_account_cds USING (id)
