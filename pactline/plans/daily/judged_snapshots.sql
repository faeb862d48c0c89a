-- Every contract snapshot with the first test that it fails, and its rank if it fails none.
-- uses: contract_snapshots, account_snapshots, latest_open_end
WITH tested AS (
    SELECT
        *,
        CASE
            WHEN sub_status IS NULL OR sub_status = 'Converted to Evergreen' THEN 'sub_status'
            WHEN test_account IS DISTINCT FROM 'false' THEN 'test_account'
            WHEN created_on IS NULL OR created_on > load_day THEN 'created_date'
            WHEN NOT EXISTS (
                FROM account_snapshots AS account
                WHERE account.id = this.accountid
                  AND account.snapshot_day = this.snapshot_day
                  AND partner_type = 'MSP'
            ) THEN 'not_partner'
            WHEN if(
                status IN ('Cancelled', 'Expired'),
                cds_insert_ts <= ends_on + INTERVAL 2 MONTH,
                status = 'Activated'
            ) IS NOT TRUE THEN 'status_or_grace'
            WHEN enddate <> '' AND NOT EXISTS (
                FROM latest_open_end AS latest
                WHERE latest.contract_id = this.id
                  AND latest.snapshot_day = this.snapshot_day
                  AND latest.max_end_dt = this.enddate
            ) THEN 'not_latest_end'
        END AS failure
    FROM contract_snapshots AS this
)
SELECT *, if(failure IS NULL, dense_rank() OVER competition, NULL) AS contract_rank
FROM tested
WINDOW competition AS (
    PARTITION BY failure, accountid, load_day ORDER BY name[-8:] DESC NULLS FIRST
)
