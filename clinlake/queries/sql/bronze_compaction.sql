SELECT
    resource_name,
    sha256(resource_json) AS payload_sha256,
    min(resource_id) AS resource_id,
    count(*) AS copies,
    count(DISTINCT extraction_timestamp) AS runs,
    min(extraction_timestamp) AS first_extracted,
    max(extraction_timestamp) AS last_extracted
FROM bronze
GROUP BY resource_name, resource_json
