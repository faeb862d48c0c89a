-- Monthly net-new bookings with other gaps in the fifth rule.
-- uses: decided_links
WITH months AS (
    SELECT
        gap_days::BIGINT AS gap_days,
        date_trunc('month', effective_startdate)::DATE AS month_start,
        count(DISTINCT booking) AS bookings,
        count(DISTINCT booking) FILTER (
            rule_number > 2 AND (
                holds[3] OR holds[4] OR holds[6] OR holds[7]
                OR (sub_status IS NOT NULL AND days_away >= gap_days)
            )
        ) AS net_new_bookings
    FROM (
        SELECT
            *,
            unnest([30, 60, 90, 180, 365]) AS gap_days,
            coalesce('contract ' || contract_id, 'order ' || orderid) AS booking
        FROM decided_links
        WHERE effective_startdate IS NOT NULL
    )
    GROUP BY ALL
)
SELECT months.*, months.net_new_bookings - usual.net_new_bookings AS change_from_default
FROM months
JOIN months AS usual ON usual.month_start = months.month_start AND usual.gap_days = 90
