WITH loads AS (
    SELECT *, lag(record_hash) OVER (PARTITION BY patient_id ORDER BY load_day) AS earlier_hash
    FROM patient_records
),
opened AS (
    FROM loads
    WHERE CASE WHEN earlier_hash IS NOT NULL THEN record_hash != earlier_hash ELSE coalesce((
        SELECT bool_or(record_hash != loads.record_hash)
        FROM patients WHERE patient_id = loads.patient_id
    ), true) END
)
SELECT
    patient_id, patient_full_name, patient_gender, patient_city, record_hash, effective_start_date,
    coalesce(closed_on, effective_end_date) AS effective_end_date,
    if(closed_on IS NULL, is_current, false) AS is_current
FROM (
    SELECT *, (
        SELECT min(load_day) FROM opened WHERE patient_id = kept.patient_id AND kept.is_current
    ) AS closed_on
    FROM silver_patient AS kept
)
UNION ALL
SELECT
    patient_id, patient_full_name, patient_gender, patient_city, record_hash, load_day,
    lead(load_day, 1, DATE '9999-12-31') OVER chain,
    lead(false, 1, true) OVER chain
FROM opened
WINDOW chain AS (PARTITION BY patient_id ORDER BY load_day)
