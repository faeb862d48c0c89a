-- The order history, with its snapshot day and the effective date read.
SELECT
    *,
    cds_history_insert_ts::DATE AS snapshot_day,
    try_cast(regexp_extract(effectivedate, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date
FROM sf_order_cds_history
