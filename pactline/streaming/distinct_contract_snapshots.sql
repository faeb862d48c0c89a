-- Each contract snapshot once, whatever the time of day.
SELECT DISTINCT
    * EXCLUDE (cds_history_insert_ts, cds_insert_ts),
    cds_history_insert_ts::DATE AS snapshot_day,
    cds_insert_ts::DATE AS load_day
FROM sf_contract_cds_history
