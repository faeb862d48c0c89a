-- The new orders of real partners that no order of the same account and contract precedes.
-- uses: typed_orders
WITH eligible AS (
    SELECT id AS orderid, accountid, contract_id, activated_date
    FROM typed_orders
    WHERE (type, status) IS NOT DISTINCT FROM ('New', 'Activated')
      AND accountid IN (
          SELECT id FROM sf_account_cds WHERE NOT test_account AND partner_type = 'MSP'
      )
)
SELECT *
FROM eligible AS this
WHERE NOT EXISTS (
    FROM eligible AS earlier
    WHERE earlier.accountid = this.accountid
      AND earlier.contract_id IS NOT DISTINCT FROM this.contract_id
      AND earlier.activated_date < coalesce(this.activated_date, DATE 'infinity')
)
