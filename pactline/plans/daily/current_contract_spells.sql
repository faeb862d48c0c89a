-- The unbroken periods in which a contract was its account's current one.
-- uses: current_contract_daily
WITH days AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY cds_insert_date) - row_number() OVER (
            PARTITION BY sf_account_id, contract_id ORDER BY cds_insert_date
        ) AS spell
    FROM (SELECT DISTINCT sf_account_id, contract_id, cds_insert_date FROM current_contract_daily)
)
SELECT
    sf_account_id, contract_id,
    min(cds_insert_date) AS first_day, max(cds_insert_date) AS last_day, count(*) AS day_count
FROM days
GROUP BY sf_account_id, contract_id, spell
