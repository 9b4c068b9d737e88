SELECT
    table_name,
    coalesce(sum(copies), 0)::bigint AS total_records,
    coalesce(sum(copies) FILTER (business_key IS NULL), 0)::bigint AS null_ids,
    count(*) FILTER (copies > 1) AS duplicate_ids
FROM (
    VALUES ('gold_patient', 'Patient'), ('gold_encounter', 'Encounter'),
        ('gold_observation', 'Observation'), ('gold_condition', 'Condition'),
        ('gold_patient_summary', 'Patient'), ('gold_clinical_summary', 'Patient')
) AS gold(table_name, resource_name)
LEFT JOIN (
    SELECT resource_name, business_key, count(*) AS copies FROM silver WHERE is_current GROUP BY ALL
) USING (resource_name)
GROUP BY ALL
