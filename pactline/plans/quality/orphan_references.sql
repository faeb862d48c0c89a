-- Filled ids in the current tables that name no record.
-- uses: current_cells
SELECT table_name, column_name, id AS record_id, value AS missing_id
FROM current_cells
WHERE value <> '' AND CASE
    WHEN column_name IN ('accountid', 'parentid') THEN value NOT IN (SELECT id FROM sf_account_cds)
    WHEN column_name IN ('sbqq__opportunity', 'opportunityid')
        THEN value NOT IN (SELECT id FROM sf_opportunity_cds)
    WHEN column_name = 'ownerid' THEN value NOT IN (SELECT id FROM sf_user_cds)
    WHEN column_name = 'contract_id' THEN value NOT IN (SELECT id FROM sf_contract_cds)
END
