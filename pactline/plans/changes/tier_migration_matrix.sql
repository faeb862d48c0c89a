-- How partners move between program tiers from month to month.
WITH states AS (
    SELECT DISTINCT ON (id, month_start)
        id,
        date_trunc('month', cds_history_insert_ts)::DATE AS month_start,
        partner_type,
        if(partner_tier1 <> '', partner_tier1, 'Unknown') AS tier
    FROM sf_account_cds_history
    ORDER BY cds_history_insert_ts DESC, partner_type DESC, partner_tier1 DESC
),
moves AS (
    SELECT later.month_start, earlier.tier AS from_tier, later.tier AS to_tier, count(*) AS n
    FROM states AS later
    JOIN states AS earlier USING (id, partner_type)
    WHERE partner_type = 'MSP' AND date_diff('month', earlier.month_start, later.month_start) = 1
    GROUP BY ALL
)
SELECT
    month_start, from_tier, to_tier, n AS account_count,
    n / sum(n) OVER (PARTITION BY month_start, from_tier) AS share
FROM moves
