-- The first snapshot that shows each real contract as lost.
-- uses: loss_reasons
SELECT DISTINCT ON (id)
    id AS contract_id, cds_history_insert_ts AS alert_ts, accountid, status, sub_status
FROM sf_contract_cds_history
SEMI JOIN loss_reasons USING (status, sub_status)
WHERE test_account = 'false'
ORDER BY alert_ts, accountid NULLS FIRST, status, sub_status
