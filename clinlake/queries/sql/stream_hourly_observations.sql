SELECT
    observation_code,
    date_trunc('hour', observed_at) AS hour_start,
    count(*) AS readings,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value
FROM (
    SELECT DISTINCT
        id,
        doc ->> '$.code.coding[0].code' AS observation_code,
        observed_at,
        try_cast(doc ->> '$.valueQuantity.value' AS double) AS value
    FROM payloads WHERE resource_name = 'Observation'
)
WHERE COLUMNS(*) IS NOT NULL AND isfinite(value)
GROUP BY ALL
