WITH stays AS (
    SELECT DISTINCT encounter_id, patient_id, encounter_start, encounter_end
    FROM encounters
    WHERE encounter_class = 'IMP' AND encounter_status = 'finished' AND patient_id IS NOT NULL
        AND encounter_end >= encounter_start
)
SELECT *, coalesce(next_start <= encounter_end + INTERVAL 720 HOUR, false) AS readmitted
FROM (
    SELECT *, (
        SELECT min(encounter_start) FROM stays
        WHERE patient_id = stay.patient_id AND encounter_start > stay.encounter_end
    ) AS next_start
    FROM stays AS stay
)
