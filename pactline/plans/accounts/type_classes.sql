-- The account types that decide the account's class.
SELECT 'Strategic' AS class, unnest(['Strategic Master', 'Strategic Child']) AS account_type
UNION ALL
SELECT 'Direct', unnest(['Direct', 'Non-Strategic Master', 'Non-Strategic Child'])
