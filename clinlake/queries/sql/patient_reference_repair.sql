WITH counted AS (
    SELECT patient_reference, string_split(patient_reference, '/') AS pieces, count(*) AS fact_rows
    FROM silver WHERE is_current AND patient_reference IS NOT NULL
    GROUP BY ALL
)
SELECT
    patient_reference,
    nullif(pieces[list_position(pieces, 'Patient') + 1], '') AS repaired_patient_id,
    fact_rows,
    coalesce(repaired_patient_id IN (SELECT patient_id FROM patients), false) AS resolves
FROM counted
WHERE len(pieces) != 2 OR pieces[1] != 'Patient'
