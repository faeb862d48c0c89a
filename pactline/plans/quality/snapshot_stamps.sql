-- The id and both days of every row of the five history tables.
SELECT table_name, id, cds_history_insert_ts::DATE AS snapshot_day, cds_insert_ts::DATE AS load_day
FROM (
    SELECT 'sf_contract_cds_history' AS table_name, * FROM sf_contract_cds_history
    UNION ALL BY NAME
    SELECT 'sf_account_cds_history' AS table_name, * FROM sf_account_cds_history
    UNION ALL BY NAME
    SELECT 'sf_opportunity_cds_history' AS table_name, * FROM sf_opportunity_cds_history
    UNION ALL BY NAME
    SELECT 'sf_order_cds_history' AS table_name, * FROM sf_order_cds_history
    UNION ALL BY NAME
    SELECT 'sf_user_cds_history' AS table_name, * FROM sf_user_cds_history
)
