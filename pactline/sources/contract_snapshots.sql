-- The contract history, with both days and its dates read.
SELECT
    *,
    cds_history_insert_ts::DATE AS snapshot_day,
    cds_insert_ts::DATE AS load_day,
    try_cast(regexp_extract(createddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS created_on,
    try_cast(regexp_extract(startdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS starts_on,
    try_cast(regexp_extract(enddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS expires_on,
    try_cast(regexp_extract(date_of_cancellation, '^\d{4}-\d\d-\d\d$') AS DATE) AS cancelled_on,
    if(date_of_cancellation <> '', cancelled_on, expires_on) AS ends_on
FROM sf_contract_cds_history
