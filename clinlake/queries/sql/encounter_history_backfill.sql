WITH opened AS (
    FROM encounter_records
    QUALIFY record_hash IS DISTINCT FROM
        lag(record_hash) OVER (PARTITION BY encounter_id ORDER BY load_day)
)
SELECT
    encounter_id,
    row_number() OVER chain AS version_number,
    encounter_status, encounter_class, encounter_start, encounter_end, patient_id, record_hash,
    load_day AS effective_start_date,
    lead(load_day, 1, DATE '9999-12-31') OVER chain AS effective_end_date,
    lead(false, 1, true) OVER chain AS is_current
FROM opened
WINDOW chain AS (PARTITION BY encounter_id ORDER BY load_day)
