-- Picklist spellings that differ from the commonest one only in case or outer spaces.
-- uses: current_cells
WITH spellings AS (
    SELECT table_name, column_name, value AS spelling, count(*) AS record_count
    FROM current_cells
    WHERE trim(value, ' ') <> ''
      AND column_name IN (
          'status', 'sub_status', 'mspbillingtype', 'stagename', 'type', 'partner_type'
      )
    GROUP BY ALL
)
SELECT *, first(spelling) OVER alike AS usual_spelling, max(record_count) OVER alike AS usual_count
FROM spellings
WINDOW alike AS (
    PARTITION BY table_name, column_name, lower(trim(spelling, ' '))
    ORDER BY record_count DESC, spelling
)
QUALIFY row_number() OVER alike > 1
