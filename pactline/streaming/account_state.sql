-- Each account's latest state, and its first filled type and usage tier.
WITH latest AS (
    SELECT DISTINCT ON (id)
        id AS account_id,
        min(cds_history_insert_ts) OVER (PARTITION BY id) AS first_seen,
        cds_history_insert_ts AS last_seen,
        partner_type, msp_type, partner_tier1, geo, ownerid
    FROM sf_account_cds_history
    ORDER BY
        last_seen DESC, partner_type DESC, msp_type DESC, partner_tier1 DESC, geo DESC, ownerid DESC
),
first_filled AS (
    SELECT DISTINCT ON (id)
        id AS account_id, msp_type AS first_msp_type, dynamicusage_tier AS first_usage_tier
    FROM sf_account_cds_history
    WHERE msp_type <> '' AND dynamicusage_tier <> ''
    ORDER BY cds_history_insert_ts, msp_type DESC, dynamicusage_tier DESC
)
SELECT * FROM latest LEFT JOIN first_filled USING (account_id)
