-- The landed and the suspect rows of each history table and day.
-- uses: snapshot_stamps, contract_snapshots, account_snapshots, deal_snapshots, order_snapshots
WITH suspects AS (
    SELECT 'sf_contract_cds_history' AS table_name, snapshot_day
    FROM contract_snapshots
    WHERE (startdate <> '' AND starts_on IS NULL)
       OR (enddate <> '' AND expires_on IS NULL)
       OR (date_of_cancellation <> '' AND cancelled_on IS NULL)
       OR (createddate <> '' AND created_on IS NULL)
    UNION ALL
    SELECT 'sf_account_cds_history', snapshot_day
    FROM (SELECT snapshot_day, partner_consultant_assigned_date AS text FROM account_snapshots)
    WHERE text <> '' AND try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    UNION ALL
    SELECT 'sf_opportunity_cds_history', snapshot_day
    FROM deal_snapshots
    WHERE closedate <> '' AND closes_on IS NULL
    UNION ALL
    SELECT 'sf_order_cds_history', snapshot_day
    FROM order_snapshots
    WHERE effectivedate <> '' AND effective_date IS NULL
)
SELECT table_name, snapshot_day, count(id) AS landed_rows, count(*) - count(id) AS suspect_rows
FROM (FROM snapshot_stamps UNION ALL BY NAME FROM suspects)
GROUP BY table_name, snapshot_day
