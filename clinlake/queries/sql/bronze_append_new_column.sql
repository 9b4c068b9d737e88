SELECT
    ingestion_date,
    count(*) AS row_count,
    count(resource_id) AS rows_with_id,
    count(full_url) AS rows_with_full_url
FROM (
    SELECT ingestion_date, resource_id, NULL AS full_url FROM bronze_observation
    UNION ALL
    SELECT ingestion_date, entry ->> '$.resource.id', entry ->> 'fullUrl'
    FROM page_entries WHERE resource_name = 'Observation'
)
GROUP BY ALL
