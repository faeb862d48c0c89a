-- Whether each history table's load of each day is missing, short or doubled.
-- uses: snapshot_stamps
WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_day), max(snapshot_day), INTERVAL 1 DAY)) AS day
    FROM snapshot_stamps
),
expected AS (
    SELECT
        day::DATE AS snapshot_day,
        'sf_' || unnest(['contract', 'account', 'opportunity', 'order', 'user']) || '_cds_history'
            AS table_name
    FROM calendar
),
loads AS (
    SELECT
        table_name, snapshot_day, count(id) AS row_count, count(DISTINCT id) AS id_count,
        count(*) FILTER (load_day < snapshot_day) AS stale_rows
    FROM expected
    LEFT JOIN snapshot_stamps USING (table_name, snapshot_day)
    GROUP BY table_name, snapshot_day
)
SELECT
    loads.*,
    previous.id_count AS previous_id_count,
    CASE
        WHEN loads.row_count = 0 THEN 'missing'
        WHEN 2 * loads.id_count < previous.id_count THEN 'short'
        WHEN 2 * loads.row_count > 3 * loads.id_count THEN 'doubled'
        ELSE 'ok'
    END AS verdict
FROM loads
ASOF LEFT JOIN (FROM loads WHERE row_count > 0) AS previous
    ON loads.table_name = previous.table_name AND loads.snapshot_day > previous.snapshot_day
