-- The account history, with both days.
SELECT *, cds_history_insert_ts::DATE AS snapshot_day, cds_insert_ts::DATE AS load_day
FROM sf_account_cds_history
