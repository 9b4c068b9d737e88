SELECT resource_name, resource_id, last_updated, extraction_timestamp, source_page
FROM payloads
WHERE last_updated >= '2024-12-25 00:00:00+00' AND last_updated < '2024-12-29 00:00:00+00'
