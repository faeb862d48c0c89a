-- Churned contracts whose account had another activated current contract within 89 days.
-- uses: net_new_churn_report, current_contract_daily
SELECT
    churned.contract_id,
    sf_account_id,
    contract_enddate,
    min(cds_insert_date) AS first_active_day,
    count(DISTINCT cds_insert_date) AS active_days,
    first(active.contract_id ORDER BY cds_insert_date, active.contract_id) AS active_contract_id
FROM net_new_churn_report AS churned
JOIN current_contract_daily AS active USING (sf_account_id)
WHERE churn_qualify
  AND active.status = 'Activated'
  AND active.contract_id <> churned.contract_id
  AND cds_insert_date - contract_enddate BETWEEN 1 AND 89
GROUP BY ALL
