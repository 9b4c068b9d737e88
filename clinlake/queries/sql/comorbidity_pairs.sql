WITH diagnoses AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY condition_code) AS with_code,
        count(DISTINCT patient_id) OVER () AS everyone
    FROM (SELECT DISTINCT patient_id, condition_code FROM conditions)
    WHERE patient_id IS NOT NULL AND condition_code IS NOT NULL
)
SELECT
    a.condition_code AS code_a,
    b.condition_code AS code_b,
    count(*) AS patients_both,
    a.with_code AS patients_a,
    b.with_code AS patients_b,
    count(*) * a.everyone / (a.with_code * b.with_code) AS lift
FROM diagnoses AS a JOIN diagnoses AS b USING (patient_id)
WHERE a.condition_code < b.condition_code
GROUP BY code_a, code_b, patients_a, patients_b, a.everyone
