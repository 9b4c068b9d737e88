SELECT
    condition_code,
    patient_gender,
    count(DISTINCT patient_id) AS patients,
    population,
    count(DISTINCT patient_id) / population AS prevalence
FROM (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY patient_gender) AS population
    FROM patients
)
JOIN conditions USING (patient_id)
WHERE condition_clinical_status = 'active' AND condition_code IS NOT NULL
GROUP BY condition_code, patient_gender, population
