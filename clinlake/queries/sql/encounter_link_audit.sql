WITH owners AS (
    SELECT DISTINCT ON (encounter_id)
        encounter_id,
        nullif(regexp_extract('/' || patient_reference, '/Patient/([^/]*)', 1), '')
            AS encounter_patient_id
    FROM (
        SELECT encounter_id, extraction_timestamp, patient_reference
        FROM encounter_records WHERE is_latest
        UNION ALL SELECT encounter_id, extraction_timestamp, patient_reference FROM encounters
    )
    ORDER BY extraction_timestamp DESC, encounter_patient_id DESC NULLS LAST
),
facts AS (
    SELECT
        resource_name,
        id AS fact_id,
        nullif(regexp_extract('/' || patient_reference, '/Patient/([^/]*)', 1), '') AS patient_id,
        nullif(regexp_extract('/' || link, '/Encounter/([^/]*)', 1), '') AS encounter_id
    FROM (SELECT *, doc ->> '$.encounter.reference' AS link FROM daily_payloads)
    WHERE is_latest AND resource_name IN ('Observation', 'Condition') AND link IS NOT NULL
)
SELECT
    facts.*,
    encounter_patient_id,
    CASE
        WHEN owners.encounter_id IS NULL THEN 'unknown_encounter'
        WHEN encounter_patient_id IS NULL THEN NULL
        WHEN patient_id IS NULL THEN 'no_patient'
        WHEN patient_id != encounter_patient_id THEN 'other_patient'
    END AS problem
FROM facts LEFT JOIN owners USING (encounter_id)
WHERE problem IS NOT NULL
