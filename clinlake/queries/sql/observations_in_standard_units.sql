WITH usual AS (
    SELECT observation_code, observation_unit AS usual_unit
    FROM observations
    WHERE observation_unit != ''
    GROUP BY observation_code, observation_unit
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY observation_code) >= 0.99
)
SELECT
    observation_id, patient_id, observation_code, value, observation_unit,
    CASE coalesce(nullif(observation_unit, ''), usual_unit)
        WHEN 'degF' THEN (value - 32) / 1.8
        WHEN 'lb' THEN value * 0.45359237
        WHEN 'in' THEN value * 2.54
        ELSE value
    END AS standard_value,
    CASE coalesce(nullif(observation_unit, ''), usual_unit)
        WHEN 'degF' THEN 'Cel'
        WHEN 'lb' THEN 'kg'
        WHEN 'in' THEN 'cm'
        ELSE coalesce(nullif(observation_unit, ''), usual_unit)
    END AS standard_unit,
    CASE
        WHEN standard_unit IS NULL THEN 'unknown'
        WHEN standard_unit = observation_unit THEN 'recorded'
        WHEN observation_unit != '' THEN 'converted'
        ELSE 'assumed'
    END AS basis
FROM observations LEFT JOIN usual USING (observation_code)
WHERE observation_code IS NOT NULL AND isfinite(value)
