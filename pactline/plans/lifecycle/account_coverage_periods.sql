-- Each partner's periods of unbroken cover.
-- uses: covered_days
WITH periods AS (
    SELECT
        accountid AS account_id, min(day) AS period_start, max(day) AS period_end,
        count(DISTINCT id) AS contract_count
    FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY accountid ORDER BY day))::INT AS run
        FROM covered_days
    )
    GROUP BY accountid, run
)
SELECT
    *,
    period_start - lag(period_end) OVER (PARTITION BY account_id ORDER BY period_start)
        AS days_since_previous,
    coalesce(days_since_previous >= 90, false) AS is_win_back
FROM periods
