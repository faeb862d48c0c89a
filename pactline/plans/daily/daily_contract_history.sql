-- Current contracts and pending orders together.
-- uses: current_contract_daily, pending_orders_daily
SELECT * FROM current_contract_daily
UNION ALL BY NAME
SELECT *, 1 AS contract_rank FROM pending_orders_daily
