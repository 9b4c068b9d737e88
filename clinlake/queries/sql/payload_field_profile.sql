WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY resource_name) AS total
    FROM payloads WHERE json_type(doc) = 'OBJECT'
)
SELECT
    resource_name,
    field_name,
    count(*) AS row_count,
    count(*) / any_value(total) AS share,
    count(DISTINCT resource_id) AS distinct_ids,
    min(ingestion_date) AS first_ingestion_date,
    max(ingestion_date) AS last_ingestion_date
FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM objects)
WHERE (doc ->> ('$."' || field_name || '"')) IS NOT NULL
GROUP BY ALL
