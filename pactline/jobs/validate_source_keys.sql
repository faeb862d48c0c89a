-- Whether each source table has one row per key. Rows are compared as JSON.
WITH source_rows AS (
    SELECT 'sf_contract_cds' AS table_name, to_json(t) AS whole FROM sf_contract_cds t
    UNION ALL SELECT 'sf_opportunity_cds', to_json(t) FROM sf_opportunity_cds t
    UNION ALL SELECT 'sf_account_cds', to_json(t) FROM sf_account_cds t
    UNION ALL SELECT 'sf_user_cds', to_json(t) FROM sf_user_cds t
    UNION ALL SELECT 'sf_order_cds', to_json(t) FROM sf_order_cds t
    UNION ALL SELECT 'sf_contract_cds_history', to_json(t) FROM sf_contract_cds_history t
    UNION ALL SELECT 'sf_opportunity_cds_history', to_json(t) FROM sf_opportunity_cds_history t
    UNION ALL SELECT 'sf_account_cds_history', to_json(t) FROM sf_account_cds_history t
    UNION ALL SELECT 'sf_user_cds_history', to_json(t) FROM sf_user_cds_history t
    UNION ALL SELECT 'sf_order_cds_history', to_json(t) FROM sf_order_cds_history t
),
keys AS (
    SELECT
        table_name,
        count(*) AS copies,
        count(DISTINCT whole) AS variants,
        count(DISTINCT json_merge_patch(
            whole, '{"cds_history_insert_ts": null, "cds_insert_ts": null}'
        )) AS versions
    FROM source_rows
    GROUP BY table_name, whole ->> 'id', (whole ->> 'cds_history_insert_ts')[:10]
),
tables AS (
    SELECT 'sf_' || entity || unnest(['_cds', '_cds_history']) AS table_name
    FROM (SELECT unnest(['contract', 'opportunity', 'account', 'user', 'order']) AS entity)
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS key_count,
    coalesce(sum(copies - variants), 0)::BIGINT AS exact_repeats,
    count(*) FILTER (copies > 1) AS repeated_keys,
    count(*) FILTER (versions > 1) AS conflicting_keys,
    CASE
        WHEN conflicting_keys > 0 THEN 'conflicts'
        WHEN repeated_keys > 0 THEN 'repeats'
        ELSE 'clean'
    END AS verdict
FROM tables
LEFT JOIN keys USING (table_name)
GROUP BY table_name
