-- Churned contracts per tier, billing type and reason.
-- uses: net_new_churn_report
WITH contracts AS (
    SELECT DISTINCT ON (contract_id)
        if(partner_tier <> '', partner_tier, 'Unknown') AS tier,
        contract_billingtype,
        if(contract_substatus = '', 'Not given', contract_substatus) AS reason,
        contract_enddate - contract_startdate AS days_held
    FROM net_new_churn_report
    WHERE churn_qualify
    ORDER BY partner_tier DESC NULLS LAST
)
SELECT
    tier, contract_billingtype, reason,
    count(*) AS contract_count,
    count(*) / sum(count(*)) OVER (PARTITION BY tier, contract_billingtype) AS share,
    avg(days_held) AS mean_days_held
FROM contracts
GROUP BY tier, contract_billingtype, reason
