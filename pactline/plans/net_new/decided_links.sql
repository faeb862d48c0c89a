-- The reported links of the chains, with the position of the first net-new rule that holds.
-- uses: contract_chain
SELECT
    *,
    try_cast(regexp_extract(contract_enddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS ends_on,
    effective_startdate
        - try_cast(regexp_extract(previous_enddate, '^\d{4}-\d\d-\d\d$') AS DATE) AS days_away,
    [
        status = 'Cancelled' AND date_diff('month', effective_startdate, ends_on) = 0,
        sub_status IN (
            'Moved to Direct to 2-Tier', 'Moved to 2-Tier to Direct', '2-Tier Parent Switch'
        ),
        sub_status <> 'Migration' AND contract_rank = 1,
        contract_id IS NULL AND contract_rank = 1,
        sub_status IS NOT NULL AND days_away >= 90,
        sub_status IS NOT NULL AND contract_rank = 2
            AND previous_substatus = 'Converted to Evergreen',
        sub_status <> 'Migration' AND record_id IS NOT NULL,
        true
    ] AS holds,
    list_position(holds, true)::BIGINT AS rule_number,
    rule_number BETWEEN 3 AND 7 AS net_new_qualify
FROM contract_chain
LEFT JOIN manual_overrides ON kind = 'net_new_contract' AND record_id = contract_id
WHERE partner_type = 'MSP' AND mspbillingtype IN ('Usage', 'Upfront')
