SELECT DISTINCT id AS observation_id, resource_last_updated
FROM payloads
WHERE resource_name = 'Observation' AND id IS NOT NULL
