WITH happenings(patient_id, event_type, event_id, event_time) AS (
    SELECT patient_id, 'encounter', encounter_id, encounter_start FROM encounters
    UNION SELECT patient_id, 'observation', observation_id, observed_at FROM observations
    UNION SELECT patient_id, 'condition', condition_id, onset_date::timestamptz FROM conditions
)
SELECT
    patient_id,
    row_number() OVER timeline AS event_number,
    event_type, event_id, event_time,
    lag(event_time) OVER timeline AS previous_time
FROM happenings
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
WINDOW timeline AS (PARTITION BY patient_id ORDER BY event_time, event_type, event_id)
