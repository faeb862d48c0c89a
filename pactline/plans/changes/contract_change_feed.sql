-- The inserts, updates and deletes between successive contract snapshots.
-- uses: contract_snapshots
WITH calendar AS (
    SELECT snapshot_day, lead(snapshot_day) OVER (ORDER BY snapshot_day) AS next_day
    FROM (SELECT DISTINCT snapshot_day FROM contract_snapshots)
),
states AS (
    SELECT DISTINCT ON (id, snapshot_day)
        id, snapshot_day, accountid, name, status, sub_status, startdate, enddate,
        date_of_cancellation, createddate, currencyisocode, paymentmethod, paymentterms,
        mspbillingtype, test_account
    FROM contract_snapshots
    ORDER BY
        cds_history_insert_ts DESC, accountid DESC, name DESC, status DESC, sub_status DESC,
        startdate DESC, enddate DESC, date_of_cancellation DESC, createddate DESC,
        currencyisocode DESC, paymentmethod DESC, paymentterms DESC, mspbillingtype DESC,
        test_account DESC
),
cells AS (
    FROM states UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (id, snapshot_day))))
),
earlier AS (
    SELECT id, next_day AS snapshot_day, field, value
    FROM cells JOIN calendar USING (snapshot_day)
    WHERE next_day IS NOT NULL
),
differences AS (
    SELECT
        id, snapshot_day, field,
        CASE
            WHEN earlier.id IS NULL THEN 'insert'
            WHEN cells.id IS NULL THEN 'delete'
            WHEN cells.value IS DISTINCT FROM earlier.value THEN 'update'
        END AS change_type
    FROM cells FULL JOIN earlier USING (id, snapshot_day, field)
)
SELECT
    id AS contract_id, snapshot_day, change_type,
    string_agg(field, ',' ORDER BY field) FILTER (change_type = 'update') AS changed_columns
FROM differences
WHERE change_type IS NOT NULL
GROUP BY id, snapshot_day, change_type
