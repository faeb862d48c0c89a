-- Percentiles of the age of activated contracts per month and billing type.
-- uses: contract_snapshots
WITH groups AS (
    SELECT
        date_trunc('month', snapshot_day)::DATE AS month_start,
        if(mspbillingtype IN ('Usage', 'Upfront'), mspbillingtype, 'Other') AS billing_type,
        count(*) AS row_count,
        list_sort(list(snapshot_day - starts_on)) AS ages
    FROM contract_snapshots
    WHERE status = 'Activated' AND starts_on <= snapshot_day
    GROUP BY ALL
)
SELECT
    * EXCLUDE (ages),
    ages[(row_count * 50 + 99) // 100] AS p50_days,
    ages[(row_count * 90 + 99) // 100] AS p90_days,
    ages[(row_count * 99 + 99) // 100] AS p99_days
FROM groups
