-- Each contract's number, and when it starts and ends as business.
-- uses: typed_contracts
WITH chosen AS (
    SELECT
        contract.*,
        deal.id AS opportunity_id,
        CASE
            WHEN contains(deal.name, 'Evergreen Migration') THEN [startdate, closedate]
            WHEN stagename IN ('Closed Won', 'Closed Won-Finance') THEN [closedate, startdate]
            ELSE [startdate]
        END AS choices,
        list_filter(choices, lambda choice: choice <> '')[1] AS start_text
    FROM typed_contracts AS contract
    LEFT JOIN sf_opportunity_cds AS deal ON deal.id = contract.sbqq__opportunity
)
SELECT
    id AS contract_id,
    accountid AS sf_account_id,
    opportunity_id,
    number AS contract_name,
    try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_startdate,
    start_date AS contract_startdate,
    end_text AS contract_enddate
FROM chosen
