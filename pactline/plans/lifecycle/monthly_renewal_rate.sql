-- The share of ending contracts that a new one followed.
-- uses: partner_terms
WITH due AS (
    SELECT
        date_trunc('month', last_date)::DATE AS month_start,
        if(mspbillingtype <> '', mspbillingtype, 'Unknown') AS billing_type,
        EXISTS (
            FROM partner_terms AS later
            WHERE later.accountid = term.accountid
              AND later.start_date > term.start_date
              AND later.start_date BETWEEN term.last_date AND term.last_date + 89
        ) AS renewed
    FROM partner_terms AS term
    WHERE last_date <= DATE '2021-05-12'
)
SELECT
    month_start,
    billing_type,
    count(*) AS due_contracts,
    count(*) FILTER (renewed) AS renewed_contracts,
    renewed_contracts / due_contracts AS renewal_rate,
    last_day(month_start) + 89 <= DATE '2021-05-12' AS is_final
FROM due
GROUP BY month_start, billing_type
