SELECT
    resource_name,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN id IS NULL THEN 'missing_id'
        WHEN (doc ->> 'resourceType') != resource_name THEN 'wrong_type'
        WHEN last_updated IS NULL THEN 'bad_last_updated'
    END AS reason,
    resource_id, resource_json, extraction_timestamp, api_url_or_params, source_page
FROM payloads
WHERE reason IS NOT NULL
