-- The current orders, with their dates read.
SELECT
    *,
    try_cast(regexp_extract(activateddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS activated_date,
    try_cast(regexp_extract(effectivedate, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date
FROM sf_order_cds
