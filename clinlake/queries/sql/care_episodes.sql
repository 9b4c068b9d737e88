WITH openings AS (
    SELECT DISTINCT patient_id, encounter_start AS episode_start
    FROM periods AS p
    WHERE NOT EXISTS (
        FROM periods
        WHERE patient_id = p.patient_id
            AND encounter_start < p.encounter_start AND encounter_end >= p.encounter_start
    )
)
SELECT
    periods.patient_id,
    episode_start,
    max(encounter_end) AS episode_end,
    count(DISTINCT encounter_id) AS encounters,
    (epoch_us(episode_end) - epoch_us(episode_start)) / 3600e6 AS episode_hours
FROM periods
ASOF JOIN openings ON periods.patient_id = openings.patient_id AND encounter_start >= episode_start
GROUP BY periods.patient_id, episode_start
