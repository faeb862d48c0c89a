-- Each current contract once, with its number and its dates read.
SELECT DISTINCT
    *,
    name[-8:] AS number,
    if(date_of_cancellation <> '', date_of_cancellation, nullif(enddate, '')) AS end_text,
    try_cast(regexp_extract(startdate, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date
FROM sf_contract_cds
