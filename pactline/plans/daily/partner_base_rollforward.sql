-- The partner base from month end to month end.
-- uses: daily_contract_history
WITH bases AS (
    SELECT cds_insert_date AS month_end, list(DISTINCT sf_account_id) AS base
    FROM daily_contract_history
    WHERE dayofmonth(cds_insert_date + 1) = 1
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(lag(base) OVER (ORDER BY month_end), []) AS previous,
        flatten(coalesce(list(base) OVER (
            ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), [])) AS ever
    FROM bases
)
SELECT
    month_end,
    len(previous) AS opening_accounts,
    len(base) - len(list_intersect(base, ever)) AS new_accounts,
    len(list_intersect(base, ever)) - len(list_intersect(base, previous)) AS returned_accounts,
    len(previous) - len(list_intersect(base, previous)) AS lost_accounts,
    len(base) AS closing_accounts
FROM compared
