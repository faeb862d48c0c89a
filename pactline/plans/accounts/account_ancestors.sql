-- Every account paired with itself and with each account above it.
WITH RECURSIVE walk AS (
    SELECT id AS member, id AS ancestor FROM sf_account_cds
    UNION
    SELECT member, parent.id
    FROM walk
    JOIN sf_account_cds AS reached ON reached.id = ancestor
    JOIN sf_account_cds AS parent ON parent.id = nullif(reached.parentid, '')
)
SELECT * FROM walk
