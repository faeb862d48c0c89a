-- Activated contracts that share a day with others of their account.
-- uses: typed_contracts
WITH terms AS (
    SELECT
        id AS contract_id, accountid, start_date,
        if(end_text IS NULL, DATE '2100-01-01', end_date) AS end_date
    FROM typed_contracts
    WHERE status = 'Activated' AND accountid <> ''
),
valid AS (FROM terms WHERE start_date <= end_date)
SELECT this.*, count(*) AS overlap_count
FROM valid AS this
JOIN valid AS other USING (accountid)
WHERE other.contract_id <> this.contract_id
  AND other.start_date <= this.end_date
  AND this.start_date <= other.end_date
GROUP BY ALL
