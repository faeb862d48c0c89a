-- Groups of current accounts joined by any chain of equal names and shared platform ids.
WITH RECURSIVE keys AS (
    SELECT id, 'name ' || nullif(regexp_replace(lower(name), '[ .,]', '', 'g'), '') AS key
    FROM sf_account_cds
    UNION
    SELECT id, 'platform ' || nullif(nebula_account_id, '')
    FROM sf_account_cds_history
    WHERE id IN (SELECT id FROM sf_account_cds)
),
links AS (SELECT one.id, two.id AS other FROM keys AS one JOIN keys AS two USING (key)),
reach AS (
    FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other
)
SELECT id AS account_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach
GROUP BY id
HAVING group_size > 1
