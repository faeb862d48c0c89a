-- The current deals with the names of their owners.
SELECT
    deal.id AS opportunity_id,
    accountid AS deal_account,
    type = 'New Business' AND stagename IN ('Closed Won', 'Closed Won-Finance') AS is_new_win,
    contains(lower(po), 'usage') AS is_usage,
    try_cast(regexp_extract(closedate, '^\d{4}-\d\d-\d\d$') AS DATE) AS closes_on,
    (SELECT name FROM sf_user_cds WHERE id = deal.ownerid) AS opportunity_owner_name
FROM sf_opportunity_cds AS deal
