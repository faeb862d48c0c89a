-- Contracts whose numbers are malformed, shared or out of order.
-- uses: typed_contracts
WITH contracts AS (FROM typed_contracts WHERE accountid <> ''),
well_formed AS (FROM contracts WHERE regexp_full_match(number, '[0-9]{8}'))
SELECT id AS contract_id, 'malformed' AS issue, accountid, number AS contract_number
FROM contracts ANTI JOIN well_formed USING (id)
UNION
SELECT this.id, if(other.number = this.number, 'shared', 'out_of_order'), accountid, this.number
FROM well_formed AS this
JOIN well_formed AS other USING (accountid)
WHERE (other.number = this.number AND other.id <> this.id)
   OR (other.number < this.number AND other.start_date > this.start_date)
