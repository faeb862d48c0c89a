-- Every term once for each day on which it has been in force.
-- uses: partner_terms
SELECT
    *,
    unnest(
        generate_series(start_date, least(last_date, DATE '2021-05-12'), INTERVAL 1 DAY)
    )::DATE AS day
FROM partner_terms
