-- Each contract that continues a converted one, with the contract that began the conversions.
-- uses: typed_contracts
WITH chain AS (
    SELECT
        id, accountid, start_date,
        row_number() OVER by_number AS place,
        lag(sub_status) OVER by_number IS NOT DISTINCT FROM 'Converted to Evergreen' AS continues
    FROM typed_contracts
    WHERE accountid <> ''
    WINDOW by_number AS (PARTITION BY accountid ORDER BY number NULLS LAST, id)
)
SELECT
    this.id AS contract_id,
    this.accountid,
    origin.id AS origin_contract_id,
    this.place - origin.place AS conversions,
    this.start_date,
    origin.start_date AS origin_start_date,
    this.start_date - origin.start_date AS days_since_origin
FROM chain AS this
ASOF JOIN (FROM chain WHERE NOT continues) AS origin
    ON this.accountid = origin.accountid AND this.place > origin.place
WHERE this.continues
