-- The Kaplan-Meier curve of contracts per billing type.
-- uses: churn_flags, typed_contracts
WITH spans AS (
    SELECT
        if(mspbillingtype <> '', mspbillingtype, 'Unknown') AS billing_type,
        least(contract_enddate, DATE '2021-05-12') - effective_startdate AS days,
        churn_qualify AND contract_enddate <= DATE '2021-05-12' AS is_event
    FROM churn_flags
    JOIN typed_contracts ON id = contract_id
    WHERE churn_flags.status IN ('Activated', 'Cancelled', 'Expired') AND days >= 0
),
steps AS (
    SELECT
        billing_type, duration_days,
        count(*) AS at_risk, count(*) FILTER (is_event AND days = duration_days) AS churned
    FROM (SELECT DISTINCT billing_type, days AS duration_days FROM spans WHERE is_event)
    JOIN spans USING (billing_type)
    WHERE days >= duration_days
    GROUP BY billing_type, duration_days
)
SELECT
    *,
    product(1 - churned / at_risk) OVER (PARTITION BY billing_type ORDER BY duration_days)
        AS survival
FROM steps
