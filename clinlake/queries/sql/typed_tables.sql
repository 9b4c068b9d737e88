-- Parsed and typed forms of the stored tables, which the other statements in this folder read.
-- Appending the rest of '????-01-01' completes a year or a month, and leaves other text as it is.
WITH
bronze AS (
    SELECT 'Patient' AS resource_name, * FROM bronze_patient
    UNION ALL SELECT 'Encounter', * FROM bronze_encounter
    UNION ALL SELECT 'Observation', * FROM bronze_observation
    UNION ALL SELECT 'Condition', * FROM bronze_condition
),
payloads AS (
    SELECT
        *,
        try_cast(resource_json AS json) AS doc,
        doc ->> '$.id' AS id,
        doc ->> '$.meta.lastUpdated' AS resource_last_updated,
        try_cast(resource_last_updated || '????-01-01'[length(resource_last_updated) + 1:]
            AS timestamptz) AS last_updated,
        doc ->> '$.subject.reference' AS patient_reference,
        regexp_replace(patient_reference, '^Patient/', '') AS patient_id,
        doc ->> '$.effectiveDateTime' AS effective,
        try_cast(effective || '????-01-01'[length(effective) + 1:] AS timestamptz) AS observed_at
    FROM bronze
),
-- The newest payload of each id and day; `is_latest` marks the newest of all, and `opening` holds
-- the version columns of a row that the run opens.
daily_payloads AS (
    SELECT
        *,
        load_day = max(load_day) OVER (PARTITION BY resource_name, id) AS is_latest,
        {
            effective_start_date: DATE '2025-01-01',
            effective_end_date: DATE '9999-12-31',
            is_current: true,
            created_timestamp: TIMESTAMPTZ '2025-01-01 00:00:00+00',
            updated_timestamp: TIMESTAMPTZ '2025-01-01 00:00:00+00'
        } AS opening
    FROM (SELECT *, extraction_timestamp::date AS load_day FROM payloads WHERE id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY resource_name, id, load_day
        ORDER BY extraction_timestamp DESC, resource_last_updated DESC NULLS LAST,
            resource_json DESC, api_url_or_params DESC, source_page DESC
    ) = 1
),
patient_records AS (
    SELECT
        id AS patient_id,
        trim(concat_ws(' ', doc ->> '$.name[0].given[0]', doc ->> '$.name[0].family'), ' ')
            AS patient_full_name,
        doc ->> '$.name[0].family' AS patient_family_name,
        doc ->> '$.name[0].given[0]' AS patient_given_name,
        lower(trim(doc ->> '$.gender', ' ')) AS patient_gender,
        doc ->> '$.birthDate' AS patient_birth_date,
        doc ->> '$.active' AS patient_active,
        doc ->> '$.deceasedBoolean' AS patient_deceased,
        doc ->> '$.address[0].city' AS patient_city,
        doc ->> '$.address[0].state' AS patient_state,
        doc ->> '$.address[0].country' AS patient_country,
        resource_last_updated, extraction_timestamp, api_url_or_params, source_page, ingestion_date,
        sha256(concat(
            patient_full_name, '||', patient_gender, '||', patient_birth_date, '||', patient_active,
            '||', patient_city, '||', patient_state, '||', patient_country
        )) AS record_hash,
        load_day, is_latest, opening
    FROM daily_payloads WHERE resource_name = 'Patient'
),
encounter_records AS (
    SELECT
        id AS encounter_id,
        lower(trim(doc ->> '$.status', ' ')) AS encounter_status,
        doc ->> '$.class.code' AS encounter_class,
        doc ->> '$.period.start' AS encounter_start,
        doc ->> '$.period.end' AS encounter_end,
        patient_reference, resource_last_updated,
        extraction_timestamp, api_url_or_params, source_page, ingestion_date, patient_id,
        sha256(concat(
            encounter_status, '||', encounter_class, '||', encounter_start, '||', encounter_end,
            '||', patient_id
        )) AS record_hash,
        load_day, is_latest, opening
    FROM daily_payloads WHERE resource_name = 'Encounter'
),
observation_records AS (
    SELECT
        id AS observation_id,
        lower(trim(doc ->> '$.status', ' ')) AS observation_status,
        doc ->> '$.code.coding[0].code' AS observation_code,
        doc ->> '$.code.coding[0].display' AS observation_display,
        doc ->> '$.valueQuantity.value' AS observation_value,
        doc ->> '$.valueQuantity.unit' AS observation_unit,
        effective AS observation_effective,
        patient_reference, resource_last_updated,
        extraction_timestamp, api_url_or_params, source_page, ingestion_date, patient_id,
        sha256(concat(
            observation_status, '||', observation_code, '||', observation_display, '||',
            observation_value, '||', observation_unit, '||', effective, '||', patient_id
        )) AS record_hash,
        load_day, is_latest, opening
    FROM daily_payloads WHERE resource_name = 'Observation'
),
condition_records AS (
    SELECT
        id AS condition_id,
        lower(trim(doc ->> '$.clinicalStatus.coding[0].code', ' ')) AS condition_clinical_status,
        doc ->> '$.verificationStatus.coding[0].code' AS condition_verification_status,
        doc ->> '$.code.coding[0].code' AS condition_code,
        doc ->> '$.code.coding[0].display' AS condition_display,
        doc ->> '$.onsetDateTime' AS onset_date,
        patient_reference, resource_last_updated,
        extraction_timestamp, api_url_or_params, source_page, ingestion_date, patient_id,
        sha256(concat(
            condition_clinical_status, '||', condition_verification_status, '||', condition_code,
            '||', condition_display, '||', onset_date, '||', patient_id
        )) AS record_hash,
        load_day, is_latest, opening
    FROM daily_payloads WHERE resource_name = 'Condition'
),
source_hashes AS (
    SELECT 'Patient' AS resource_name, patient_id AS business_key, record_hash AS source_hash
    FROM patient_records WHERE is_latest
    UNION ALL SELECT 'Encounter', encounter_id, record_hash FROM encounter_records WHERE is_latest
    UNION ALL SELECT 'Condition', condition_id, record_hash FROM condition_records WHERE is_latest
    UNION ALL SELECT 'Observation', observation_id, record_hash
    FROM observation_records WHERE is_latest
),
silver AS (
    SELECT 'Patient' AS resource_name, patient_id AS business_key, * FROM silver_patient
    UNION ALL BY NAME
    SELECT 'Encounter' AS resource_name, encounter_id AS business_key, * FROM silver_encounter
    UNION ALL BY NAME
    SELECT 'Observation' AS resource_name, observation_id AS business_key, * FROM silver_observation
    UNION ALL BY NAME
    SELECT 'Condition' AS resource_name, condition_id AS business_key, * FROM silver_condition
),
key_changes AS (
    SELECT
        resource_name,
        business_key,
        CASE
            WHEN source_hash IS NULL THEN 'absent'
            WHEN count(record_hash) = 0 THEN 'new'
            WHEN count(*) FILTER (is_current) = 0 THEN 'reopened'
            WHEN bool_or(is_current AND record_hash != source_hash) THEN 'changed'
            ELSE 'unchanged'
        END AS change_kind,
        source_hash,
        count(*) FILTER (is_current) AS current_rows
    FROM source_hashes FULL JOIN silver USING (resource_name, business_key)
    GROUP BY resource_name, business_key, source_hash
),
patients AS (
    SELECT
        *,
        try_cast(patient_birth_date[:10] || '????-01-01'[length(patient_birth_date) + 1:] AS date)
            AS birth_date,
        2025 - year(birth_date) - (dayofyear(birth_date) > 1)::int AS patient_age
    FROM silver_patient WHERE is_current
),
encounters AS (
    SELECT
        *,
        encounter_start::date AS encounter_date,
        (floor(epoch(encounter_end)) - floor(epoch(encounter_start))) / 60
            AS encounter_duration_minutes
    FROM (
        SELECT * REPLACE (
            try_cast(encounter_start || '????-01-01'[length(encounter_start) + 1:] AS timestamptz)
                AS encounter_start,
            try_cast(encounter_end || '????-01-01'[length(encounter_end) + 1:] AS timestamptz)
                AS encounter_end
        )
        FROM silver_encounter WHERE is_current
    )
),
periods AS (
    SELECT DISTINCT encounter_id, patient_id, encounter_start, encounter_end
    FROM encounters WHERE patient_id IS NOT NULL AND encounter_end >= encounter_start
),
observations AS (
    SELECT
        *,
        try_cast(observation_effective || '????-01-01'[length(observation_effective) + 1:]
            AS timestamptz) AS observed_at,
        observed_at::date AS observation_date,
        try_cast(observation_value AS double) AS value
    FROM silver_observation WHERE is_current
),
readings AS (
    SELECT observation_id, patient_id, observation_code, observation_unit, observed_at, value
    FROM observations
    WHERE patient_id IS NOT NULL AND observation_code IS NOT NULL AND observed_at IS NOT NULL
        AND isfinite(value)
),
conditions AS (
    SELECT * REPLACE (
        try_cast(onset_date[:10] || '????-01-01'[length(onset_date) + 1:] AS date) AS onset_date
    )
    FROM silver_condition WHERE is_current
),
patient_summary AS (
    SELECT
        patient_id, patient_full_name, patient_gender, birth_date, patient_age,
        patient_city, patient_state, patient_country,
        (SELECT count(*) FROM encounters WHERE patient_id = p.patient_id) AS total_encounters,
        (SELECT count(*) FROM observations WHERE patient_id = p.patient_id) AS total_observations,
        (SELECT count(*) FROM conditions WHERE patient_id = p.patient_id) AS total_conditions,
        (SELECT min(encounter_date) FROM encounters WHERE patient_id = p.patient_id)
            AS first_encounter_date,
        (SELECT max(encounter_date) FROM encounters WHERE patient_id = p.patient_id)
            AS last_encounter_date
    FROM patients AS p
),
bundles AS (
    SELECT
        *,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        coalesce(json_extract(doc, '$.entry[*]'), []) AS entries,
        json_extract(doc, '$.link[*]') AS links,
        [link ->> 'url' FOR link IN links IF (link ->> 'relation') = 'self'][1] AS self_url,
        [link ->> 'url' FOR link IN links IF (link ->> 'relation') = 'next'][1] AS next_url,
        strftime(extraction_timestamp, '%Y-%m-%d') AS ingestion_date
    FROM (SELECT *, try_cast(body AS json) AS doc FROM landed_pages)
),
page_entries AS (
    SELECT file_path, resource_name, ingestion_date, unnest(entries) AS entry FROM bundles
)
