SELECT table_name, layer, true AS present, row_count, 'ok' AS verdict
FROM (
    VALUES ('bronze_patient', 'bronze', (SELECT count(*) FROM bronze_patient)),
        ('bronze_encounter', 'bronze', (SELECT count(*) FROM bronze_encounter)),
        ('bronze_observation', 'bronze', (SELECT count(*) FROM bronze_observation)),
        ('bronze_condition', 'bronze', (SELECT count(*) FROM bronze_condition)),
        ('execution_log', 'log', (SELECT count(*) FROM execution_log)),
        ('silver_patient', 'silver', (SELECT count(*) FROM silver_patient)),
        ('silver_encounter', 'silver', (SELECT count(*) FROM silver_encounter)),
        ('silver_observation', 'silver', (SELECT count(*) FROM silver_observation)),
        ('silver_condition', 'silver', (SELECT count(*) FROM silver_condition))
) AS inputs(table_name, layer, row_count)
UNION ALL
SELECT
    unnest([
        'gold_patient', 'gold_encounter', 'gold_observation', 'gold_condition',
        'gold_patient_summary', 'gold_clinical_summary'
    ]),
    'gold', false, NULL, 'warning'
