-- How much of each date column held as text is null, empty, readable and unreadable.
WITH texts_by_column AS (
    SELECT
        'sf_contract_cds' AS table_name,
        unnest(['startdate', 'enddate', 'date_of_cancellation']) AS column_name,
        unnest([list(startdate), list(enddate), list(date_of_cancellation)]) AS texts
    FROM sf_contract_cds
    UNION ALL
    SELECT
        'sf_contract_cds_history',
        unnest(['startdate', 'enddate', 'date_of_cancellation', 'createddate']),
        unnest([list(startdate), list(enddate), list(date_of_cancellation), list(createddate)])
    FROM sf_contract_cds_history
    UNION ALL
    SELECT 'sf_opportunity_cds', 'closedate', list(closedate) FROM sf_opportunity_cds
    UNION ALL
    SELECT 'sf_opportunity_cds_history', 'closedate', list(closedate)
    FROM sf_opportunity_cds_history
    UNION ALL
    SELECT 'sf_order_cds', 'activateddate', list(activateddate) FROM sf_order_cds
    UNION ALL
    SELECT 'sf_order_cds', 'effectivedate', list(effectivedate) FROM sf_order_cds
    UNION ALL
    SELECT 'sf_order_cds_history', 'effectivedate', list(effectivedate) FROM sf_order_cds_history
    UNION ALL
    SELECT
        'sf_account_cds_history',
        'partner_consultant_assigned_date',
        list(partner_consultant_assigned_date)
    FROM sf_account_cds_history
),
cells AS (
    SELECT *, true AS is_row, try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM (SELECT table_name, column_name, unnest(texts) AS text FROM texts_by_column)
)
SELECT
    table_name,
    column_name,
    count(is_row) - count(text) AS null_rows,
    count(*) FILTER (text = '') AS empty_rows,
    count(day) AS readable_rows,
    count(*) FILTER (text <> '' AND day IS NULL) AS unreadable_rows,
    min(day) AS earliest,
    max(day) AS latest
FROM (SELECT table_name, column_name FROM texts_by_column)
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
