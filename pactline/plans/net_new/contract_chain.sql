-- Each contract or deal with its rank and neighbours in its account. Nulls sort last.
-- uses: contract_attributes
SELECT
    *,
    lead(partner_tier) OVER by_start AS next_partner_tier,
    lead(geo) OVER by_start AS next_geo,
    lag(effective_startdate) OVER by_number AS previous_effectivedate,
    lag(contract_enddate, if(previous_substatus = 'Converted to Evergreen', 2, 1))
        OVER by_number AS previous_enddate,
    dense_rank() OVER by_number_alone AS contract_rank
FROM contract_attributes
WINDOW
    by_start AS (
        PARTITION BY sf_account_id
        ORDER BY effective_startdate, contract_id, orderid, msp_type_new, partner_tier, geo
    ),
    by_number AS (
        PARTITION BY sf_account_id
        ORDER BY contract_name, contract_id, orderid, msp_type_new, partner_tier, geo
    ),
    by_number_alone AS (PARTITION BY sf_account_id ORDER BY contract_name)
