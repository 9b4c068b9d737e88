SELECT
    'vw_patient_analytics' AS view_name,
    count(*) AS row_count,
    count(DISTINCT patient_id) AS distinct_patients,
    min(birth_date) AS first_date,
    max(birth_date) AS last_date
FROM patients
UNION ALL
SELECT
    'vw_encounter_analytics', count(*), count(DISTINCT patient_id),
    min(encounter_date), max(encounter_date)
FROM encounters
UNION ALL
SELECT
    'vw_observation_analytics', count(*), count(DISTINCT patient_id),
    min(observation_date), max(observation_date)
FROM observations
UNION ALL
SELECT
    'vw_condition_analytics', count(*), count(DISTINCT patient_id),
    min(onset_date), max(onset_date)
FROM conditions
