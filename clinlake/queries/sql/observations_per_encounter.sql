SELECT
    periods.*,
    count(observed_at) AS observations,
    min(observed_at) AS first_observed,
    max(observed_at) AS last_observed
FROM periods
LEFT JOIN observations ON periods.patient_id = observations.patient_id
    AND observed_at BETWEEN encounter_start AND encounter_end
GROUP BY ALL
