SELECT
    census_date,
    encounter_class,
    count(DISTINCT encounter_id) AS encounters,
    count(DISTINCT patient_id) AS patients
FROM (SELECT DATE '2024-01-01' + unnest(range(366))::int AS census_date)
JOIN encounters ON encounter_start <= census_date::timestamptz
WHERE encounter_status IN ('finished', 'in-progress')
    AND coalesce(encounter_end > census_date::timestamptz, encounter_status = 'in-progress')
GROUP BY ALL
