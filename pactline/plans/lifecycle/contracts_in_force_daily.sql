-- Contracts and partners in force on every calendar day.
-- uses: covered_days
WITH calendar AS (
    SELECT unnest(generate_series(min(day), DATE '2021-05-12', INTERVAL 1 DAY))::DATE
        AS calendar_day
    FROM covered_days
)
SELECT
    calendar_day,
    count(id) AS contracts_in_force,
    count(DISTINCT accountid) AS accounts_in_force,
    count(*) FILTER (day = start_date) AS contracts_started,
    count(*) FILTER (day = last_date) AS contracts_ended
FROM calendar
LEFT JOIN covered_days ON day = calendar_day
GROUP BY calendar_day
