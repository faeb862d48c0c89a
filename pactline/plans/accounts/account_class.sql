-- Every current account as Strategic or Direct.
-- uses: type_classes
WITH latest AS (
    SELECT DISTINCT ON (id) id, msp_type
    FROM sf_account_cds_history
    ORDER BY cds_history_insert_ts DESC, msp_type DESC NULLS LAST
),
account AS (SELECT id AS account_id, nullif(parentid, '') AS parentid FROM sf_account_cds)
SELECT
    account_id,
    msp_type,
    account.parentid,
    parent.name AS parent_company_name,
    coalesce(class, if(kind IS NULL, 'Direct', 'Strategic')) AS msp_account_type
FROM account
LEFT JOIN latest ON latest.id = account_id
LEFT JOIN sf_account_cds AS parent ON parent.id = account.parentid
LEFT JOIN type_classes ON account_type = msp_type
LEFT JOIN manual_overrides ON kind = 'strategic_parent' AND record_id = account.parentid
