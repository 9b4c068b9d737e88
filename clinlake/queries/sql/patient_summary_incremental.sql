WITH rows_before AS (
    SELECT resource_name, business_key, patient_id FROM silver WHERE is_current
),
replaced AS (
    SELECT resource_name, business_key FROM key_changes
    WHERE change_kind IN ('new', 'reopened', 'changed')
),
rows_after AS (
    FROM rows_before ANTI JOIN replaced USING (resource_name, business_key)
    UNION ALL
    FROM (
        SELECT resource_name, id AS business_key, if(resource_name = 'Patient', id, patient_id)
        FROM daily_payloads WHERE is_latest
    ) SEMI JOIN replaced USING (resource_name, business_key)
),
totals AS (
    SELECT
        is_after,
        patient_id,
        count(*) FILTER (resource_name = 'Encounter') AS total_encounters,
        count(*) FILTER (resource_name = 'Observation') AS total_observations,
        count(*) FILTER (resource_name = 'Condition') AS total_conditions
    FROM (SELECT *, false AS is_after FROM rows_before UNION ALL SELECT *, true FROM rows_after)
    GROUP BY ALL
    HAVING bool_or(resource_name = 'Patient')
)
SELECT
    patient_id,
    if(old.is_after IS NULL, 'inserted', 'updated') AS change_kind,
    new.* EXCLUDE (is_after, patient_id),
    new.total_encounters - coalesce(old.total_encounters, 0) AS encounter_delta,
    new.total_observations - coalesce(old.total_observations, 0) AS observation_delta,
    new.total_conditions - coalesce(old.total_conditions, 0) AS condition_delta
FROM (FROM totals WHERE is_after) AS new
LEFT JOIN (FROM totals WHERE NOT is_after) AS old USING (patient_id)
WHERE change_kind = 'inserted' OR [encounter_delta, observation_delta, condition_delta] != [0, 0, 0]
