-- Accounts that are new by their first contract or deal soon after a duplicate was under contract.
-- uses: net_new_flags, duplicate_account_groups, covered_days
WITH wins AS (
    SELECT sf_account_id, min(effective_startdate) AS won_on
    FROM net_new_flags
    WHERE rule_number IN (3, 4)
    GROUP BY sf_account_id
)
SELECT sf_account_id, own.group_id, won_on, max(day) AS last_covered_on
FROM wins
JOIN duplicate_account_groups AS own ON own.account_id = sf_account_id
JOIN duplicate_account_groups AS other
    ON other.group_id = own.group_id AND other.account_id <> own.account_id
JOIN covered_days ON accountid = other.account_id
WHERE won_on - day BETWEEN 1 AND 89
GROUP BY ALL
