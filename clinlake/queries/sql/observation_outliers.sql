SELECT
    observation_id, patient_id, observation_code, observation_unit, value,
    avg(value) OVER measure AS group_mean,
    stddev_samp(value) OVER measure AS group_stddev,
    (value - group_mean) / group_stddev AS z_score
FROM observations
WHERE observation_code IS NOT NULL AND isfinite(value)
WINDOW measure AS (PARTITION BY observation_code, observation_unit)
QUALIFY group_stddev > 0 AND abs(z_score) > 3
