-- The statuses and sub-statuses that say that the partner left.
SELECT
    'Cancelled' AS status,
    unnest([
        'Terminated via API', 'Termination', 'Refunded', 'Collections',
        'Master Contract Cancelled', 'Non-renewal', 'Suspended Via API', ''
    ]) AS sub_status
UNION ALL
SELECT 'Expired', unnest(['Non-renewal', ''])
