-- The daily contract history of month ends and of the running month.
-- uses: daily_contract_history
SELECT *
FROM daily_contract_history
WHERE dayofmonth(cds_insert_date + 1) = 1
   OR date_diff('month', cds_insert_date, DATE '2021-05-12') = 0
