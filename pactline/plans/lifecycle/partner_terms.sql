-- The signed contracts of real partners that had begun; an open one ends at infinity.
-- uses: typed_contracts
SELECT
    id, accountid, mspbillingtype, start_date,
    if(end_text IS NULL, DATE 'infinity', end_date) AS last_date
FROM typed_contracts
WHERE status IN ('Activated', 'Cancelled', 'Expired')
  AND start_date <= DATE '2021-05-12'
  AND start_date <= last_date
  AND accountid IN (
      SELECT id FROM sf_account_cds WHERE partner_type = 'MSP' AND test_account IS NOT TRUE
  )
