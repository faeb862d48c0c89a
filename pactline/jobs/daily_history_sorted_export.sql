-- The daily contract history with each row's rank in reading order.
-- uses: daily_contract_history
SELECT *, rank() OVER (ORDER BY cds_insert_date DESC, createddate DESC NULLS FIRST) AS sort_position
FROM daily_contract_history
