-- Every non-null text value of the current contracts, deals, accounts and orders, once per record.
SELECT DISTINCT table_name, column_name, id, value
FROM (
    SELECT 'sf_contract_cds' AS table_name, * FROM sf_contract_cds
    UNION ALL BY NAME
    SELECT 'sf_opportunity_cds' AS table_name, * FROM sf_opportunity_cds
    UNION ALL BY NAME
    SELECT 'sf_account_cds' AS table_name, * EXCLUDE (test_account) FROM sf_account_cds
    UNION ALL BY NAME
    SELECT 'sf_order_cds' AS table_name, * FROM sf_order_cds
) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, id))))
