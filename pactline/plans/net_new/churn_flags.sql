-- Whether each contract was lost in a month other than the one in which it began.
-- uses: typed_contracts, contract_effective_dates, loss_reasons
SELECT
    contract_id,
    sf_account_id,
    contract.status,
    contract.sub_status,
    effective_startdate,
    end_date AS contract_enddate,
    coalesce(
        loss.status IS NOT NULL AND date_diff('month', effective_startdate, end_date) <> 0, false
    ) AS churn_qualify
FROM contract_effective_dates
JOIN typed_contracts AS contract ON contract.id = contract_id
LEFT JOIN loss_reasons AS loss
    ON loss.status = contract.status AND loss.sub_status = contract.sub_status
