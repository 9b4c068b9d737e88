WITH events AS (
    SELECT
        resource_name,
        business_key AS fact_id,
        patient_id,
        coalesce(encounter_start, observation_effective, onset_date) AS event_time,
        (SELECT min(birth_date) FROM patients WHERE patient_id = silver.patient_id) AS birth_date,
        extraction_timestamp, encounter_status, encounter_start, encounter_end
    FROM silver WHERE is_current AND resource_name != 'Patient'
)
SELECT
    resource_name, fact_id, patient_id, event_time, birth_date,
    CASE
        WHEN if(
            least(length(encounter_start), length(encounter_end)) > 10,
            try_cast(encounter_end AS timestamptz) < try_cast(encounter_start AS timestamptz),
            try_cast(encounter_end[:10] AS date) < try_cast(
                encounter_start[:10] || '????-01-01'[length(encounter_start) + 1:] AS date
            )
        ) THEN 'ends_before_start'
        WHEN try_cast(event_time[:10] AS date) < birth_date
            AND birth_date > extraction_timestamp::date + 1 THEN 'future_birth'
        WHEN try_cast(event_time[:10] AS date) < birth_date THEN 'before_birth'
        WHEN try_cast(event_time[:10] AS date) > extraction_timestamp::date + 1
            AND encounter_status IS DISTINCT FROM 'planned' THEN 'after_extraction'
    END AS problem
FROM events
WHERE problem IS NOT NULL
