-- What became of every order that was ever pending.
-- uses: pending_orders_daily
WITH pending AS (
    SELECT
        orderid,
        min(cds_insert_date) AS first_pending_day,
        max(cds_insert_date) AS last_pending_day,
        count(DISTINCT cds_insert_date) AS pending_days,
        max([cds_insert_date, latest_contract_start_date])[2] AS expected_start
    FROM pending_orders_daily
    GROUP BY orderid
)
SELECT
    pending.*,
    CASE
        WHEN id IS NULL THEN 'missing'
        WHEN status IS DISTINCT FROM 'Activated' THEN 'withdrawn'
        WHEN contract_id IN (SELECT id FROM sf_contract_cds) THEN 'contracted'
        WHEN expected_start > DATE '2021-05-12' THEN 'waiting'
        ELSE 'overdue'
    END AS outcome
FROM pending
LEFT JOIN sf_order_cds ON id = orderid
