-- Churned contracts whose loss was first recorded after the month in which it counts.
-- uses: net_new_churn_report, contract_snapshots, loss_reasons
WITH recorded AS (
    SELECT id AS contract_id, min(snapshot_day) AS recorded_on
    FROM contract_snapshots
    SEMI JOIN loss_reasons USING (status, sub_status)
    GROUP BY id
)
SELECT DISTINCT
    contract_id, sf_account_id, contract_enddate, recorded_on,
    recorded_on - contract_enddate AS days_late
FROM net_new_churn_report
JOIN recorded USING (contract_id)
WHERE churn_qualify
  AND date_diff('month', contract_enddate, recorded_on) > 0
  AND EXISTS (
      FROM contract_snapshots WHERE id = recorded.contract_id AND snapshot_day < recorded_on
  )
