-- Deal owners ranked by their net-new bookings of each quarter.
-- uses: net_new_churn_report
WITH owners AS (
    SELECT
        date_trunc('quarter', effective_startdate)::DATE AS quarter_start,
        if(opportunity_owner_name <> '', opportunity_owner_name, 'Unassigned') AS owner_name,
        count(DISTINCT booking) AS bookings,
        count(DISTINCT booking) FILTER (churn_qualify) AS churned_bookings,
        count(DISTINCT booking) FILTER (
            opportunity_owner_name <> '' AND opportunity_owner_name = account_owner_name
        ) AS own_account_bookings
    FROM (
        SELECT *, coalesce('contract ' || contract_id, 'order ' || orderid) AS booking
        FROM net_new_churn_report
    )
    WHERE net_new_qualify AND effective_startdate IS NOT NULL
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY quarter_start ORDER BY bookings DESC) AS owner_rank
FROM owners
