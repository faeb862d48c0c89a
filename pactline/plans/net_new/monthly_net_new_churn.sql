-- Partners won and lost per month, class and region, with subtotals.
-- uses: net_new_churn_report
WITH events AS (
    SELECT *, effective_startdate AS day, true AS won
    FROM net_new_churn_report
    WHERE net_new_qualify
    UNION ALL
    SELECT *, contract_enddate, false FROM net_new_churn_report WHERE churn_qualify
),
labelled AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start, msp_account_type,
        if(geo <> '', geo, 'Unknown') AS geo, sf_account_id, won
    FROM events
    WHERE day IS NOT NULL
)
SELECT
    month_start,
    (2 - grouping(msp_account_type) - grouping(geo))::BIGINT AS detail_level,
    msp_account_type,
    geo,
    count(DISTINCT sf_account_id) FILTER (won) AS net_new_accounts,
    count(DISTINCT sf_account_id) FILTER (NOT won) AS churned_accounts,
    net_new_accounts - churned_accounts AS net_change
FROM labelled
GROUP BY month_start, ROLLUP (msp_account_type, geo)
