-- For the partners of each first month, the share under contract at every later month end.
-- uses: partner_terms
WITH members AS (
    SELECT accountid, date_trunc('month', min(start_date))::DATE AS cohort_month
    FROM partner_terms
    GROUP BY accountid
),
month_ends AS (
    SELECT
        *,
        last_day(unnest(generate_series(cohort_month, DATE '2021-05-12', INTERVAL 1 MONTH))) AS day
    FROM members
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, day) AS months_since,
    count(DISTINCT month_ends.accountid) AS cohort_accounts,
    count(DISTINCT term.accountid) AS retained_accounts,
    retained_accounts / cohort_accounts AS retention
FROM month_ends
LEFT JOIN partner_terms AS term
    ON term.accountid = month_ends.accountid AND day BETWEEN start_date AND last_date
WHERE day <= DATE '2021-05-12'
GROUP BY cohort_month, day
