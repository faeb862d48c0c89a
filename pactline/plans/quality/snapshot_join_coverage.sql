-- How many contract snapshots the same-day look-ups lose or multiply.
-- uses: contract_snapshots, account_snapshots
WITH joined AS (
    SELECT
        contract.snapshot_day,
        count(*) AS combinations, count(account.id) AS accounts, count(owner.id) AS owners
    FROM (SELECT *, row_number() OVER () AS line FROM contract_snapshots) AS contract
    LEFT JOIN account_snapshots AS account
        ON account.id = contract.accountid AND account.snapshot_day = contract.snapshot_day
    LEFT JOIN sf_user_cds_history AS owner
        ON owner.id = account.ownerid AND owner.cds_history_insert_ts::DATE = account.snapshot_day
    GROUP BY contract.snapshot_day, line
)
SELECT
    snapshot_day,
    count(*) AS contract_rows,
    count(*) FILTER (accounts = 0) AS without_account,
    count(*) FILTER (accounts > 0 AND owners = 0) AS without_owner,
    count(*) FILTER (combinations > 1) AS multiplied_rows,
    sum(combinations)::BIGINT AS joined_rows
FROM joined
GROUP BY snapshot_day
