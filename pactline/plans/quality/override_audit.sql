-- Every manual override, with what is wrong with it.
SELECT
    *,
    CASE
        WHEN kind NOT IN ('effective_start', 'net_new_contract', 'strategic_parent', 'max_end')
            THEN 'unknown_kind'
        WHEN kind IN ('effective_start', 'max_end') AND override_date IS NULL THEN 'missing_date'
        WHEN CASE kind
            WHEN 'net_new_contract' THEN record_id IN (SELECT id FROM sf_contract_cds)
            WHEN 'max_end' THEN record_id IN (SELECT id FROM sf_account_cds_history)
            ELSE record_id IN (SELECT id FROM sf_account_cds)
        END THEN 'ok'
        ELSE 'missing_record'
    END AS finding
FROM manual_overrides
