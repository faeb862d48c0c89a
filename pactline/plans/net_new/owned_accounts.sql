-- The current accounts with the names of their owners.
SELECT
    account.id AS sf_account_id,
    nullif(parentid, '') AS parentid,
    partner_type,
    test_account,
    nullif(mspbillingtype, '') AS account_billing_type,
    (SELECT name FROM sf_user_cds WHERE id = account.ownerid) AS account_owner_name
FROM sf_account_cds AS account
