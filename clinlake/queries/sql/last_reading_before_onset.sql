SELECT onsets.*, observation_id, observed_at, value
FROM (
    SELECT DISTINCT condition_id, patient_id, onset_date
    FROM conditions WHERE patient_id IS NOT NULL AND onset_date IS NOT NULL
) AS onsets
LEFT JOIN readings ON onsets.patient_id = readings.patient_id
    AND observation_code = 'OB-001' AND observed_at::date < onset_date
QUALIFY row_number() OVER (
    PARTITION BY condition_id, onsets.patient_id, onset_date
    ORDER BY observed_at DESC, observation_id DESC, value DESC
) = 1
