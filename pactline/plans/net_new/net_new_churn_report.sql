-- The net-new and churn report.
-- uses: decided_links, churn_flags, type_classes
SELECT
    sf_account_id, link.parentid, opportunity_id, orderid, contract_id,
    ifnull(
        if(
            previous_substatus = 'Converted to Evergreen' AND contract_rank <> 1,
            previous_effectivedate,
            fixed_start.override_date
        ),
        effective_startdate
    ) AS effective_startdate,
    contract_startdate,
    ends_on AS contract_enddate,
    link.mspbillingtype AS contract_billingtype,
    status AS contract_status,
    sub_status AS contract_substatus,
    account_owner_name, opportunity_owner_name,
    ifnull(partner_tier, next_partner_tier) AS partner_tier,
    ifnull(geo, next_geo) AS geo,
    net_new_qualify,
    EXISTS (
        FROM churn_flags WHERE churn_qualify AND churn_flags.contract_id = link.contract_id
    ) AS churn_qualify,
    msp_type_new,
    parent.name AS parent_company_name,
    coalesce(class, if(listed_parent.kind IS NULL, 'Direct', 'Strategic')) AS msp_account_type
FROM decided_links AS link
LEFT JOIN sf_account_cds AS parent ON parent.id = link.parentid
LEFT JOIN type_classes ON account_type = msp_type_new
LEFT JOIN manual_overrides AS fixed_start
    ON fixed_start.kind = 'effective_start' AND fixed_start.record_id = sf_account_id
LEFT JOIN manual_overrides AS listed_parent
    ON listed_parent.kind = 'strategic_parent' AND listed_parent.record_id = link.parentid
