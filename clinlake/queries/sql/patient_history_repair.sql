WITH kept AS (
    FROM silver_patient
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY patient_id ORDER BY effective_start_date, created_timestamp, record_hash
    )
)
SELECT
    patient_id,
    row_number() OVER chain AS version_number,
    record_hash,
    effective_start_date,
    lead(effective_start_date, 1, DATE '9999-12-31') OVER chain AS effective_end_date,
    lead(false, 1, true) OVER chain AS is_current,
    created_timestamp
FROM kept
WINDOW chain AS (
    PARTITION BY patient_id ORDER BY effective_start_date, created_timestamp, record_hash
)
