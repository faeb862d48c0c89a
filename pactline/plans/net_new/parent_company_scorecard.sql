-- The partners gained and lost directly under each parent company.
-- uses: net_new_churn_report
SELECT
    parentid,
    parent_company_name,
    count(DISTINCT sf_account_id) AS child_accounts,
    count(DISTINCT sf_account_id) FILTER (msp_account_type = 'Strategic') AS strategic_accounts,
    count(DISTINCT sf_account_id) FILTER (net_new_qualify) AS net_new_accounts,
    count(DISTINCT sf_account_id) FILTER (churn_qualify) AS churned_accounts,
    churned_accounts / child_accounts AS churn_share,
    max(effective_startdate) FILTER (net_new_qualify) AS latest_net_new
FROM net_new_churn_report
WHERE parentid IS NOT NULL
GROUP BY parentid, parent_company_name
