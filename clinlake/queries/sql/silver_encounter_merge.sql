WITH changes AS (
    SELECT business_key AS encounter_id, change_kind
    FROM key_changes WHERE resource_name = 'Encounter'
)
SELECT * EXCLUDE (change_kind, closes) REPLACE (
    if(closes, DATE '2025-01-01', effective_end_date) AS effective_end_date,
    if(closes, false, is_current) AS is_current,
    if(closes, TIMESTAMPTZ '2025-01-01 00:00:00+00', updated_timestamp) AS updated_timestamp
)
FROM (
    SELECT *, is_current AND change_kind = 'changed' AS closes
    FROM silver_encounter JOIN changes USING (encounter_id)
)
UNION ALL BY NAME
SELECT * EXCLUDE (load_day, is_latest, change_kind, opening), opening.*
FROM encounter_records JOIN changes USING (encounter_id)
WHERE is_latest AND change_kind != 'unchanged'
