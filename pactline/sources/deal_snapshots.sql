-- The opportunity history, with its snapshot day and the close date read.
SELECT
    *,
    cds_history_insert_ts::DATE AS snapshot_day,
    try_cast(regexp_extract(closedate, '^\d{4}-\d\d-\d\d$') AS DATE) AS closes_on
FROM sf_opportunity_cds_history
