-- What a nightly run records about the two reports.
-- uses: net_new_churn_report, daily_contract_history
SELECT
    'net_new_churn_report' AS output_name,
    count(*) AS row_count,
    count(DISTINCT sf_account_id) AS account_count,
    count(*) - count(contract_id) AS uncontracted_rows,
    min(effective_startdate) AS first_day,
    max(effective_startdate) AS last_day
FROM net_new_churn_report
UNION ALL
SELECT
    'daily_contract_history', count(*), count(DISTINCT sf_account_id),
    count(*) - count(contract_id), min(cds_insert_date), max(cds_insert_date)
FROM daily_contract_history
