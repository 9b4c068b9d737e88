WITH texts AS (
    SELECT 'patient_birth_date' AS column_name, patient_birth_date AS text, is_current
    FROM silver_patient
    UNION ALL SELECT 'encounter_start', encounter_start, is_current FROM silver_encounter
    UNION ALL SELECT 'encounter_end', encounter_end, is_current FROM silver_encounter
    UNION ALL SELECT 'onset_date', onset_date, is_current FROM silver_condition
    UNION ALL SELECT 'observation_value', observation_value, is_current FROM silver_observation
    UNION ALL
    SELECT 'observation_effective', observation_effective, is_current FROM silver_observation
),
tried AS (
    SELECT *, CASE column_name
        WHEN 'observation_value' THEN try_cast(text AS double) IS NOT NULL
        ELSE try_cast(text || '????-01-01'[length(text) + 1:] AS timestamptz) IS NOT NULL
    END AS converts
    FROM texts WHERE is_current
)
SELECT
    column_name,
    count(is_current) AS row_count,
    count(is_current) - count(text) AS null_values,
    count(text) FILTER (NOT converts) AS lost_values,
    count(*) FILTER (converts AND length(text) < 10 AND column_name != 'observation_value')
        AS partial_values,
    count(*) FILTER (converts) AS converted_values
FROM (
    VALUES ('patient_birth_date'), ('encounter_start'), ('encounter_end'), ('onset_date'),
        ('observation_value'), ('observation_effective')
) AS expected(column_name)
LEFT JOIN tried USING (column_name)
GROUP BY ALL
