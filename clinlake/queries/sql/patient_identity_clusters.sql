WITH RECURSIVE records AS (
    SELECT id, doc FROM payloads WHERE resource_name = 'Patient' AND id IS NOT NULL
),
links AS (
    SELECT id, link[9:] AS other
    FROM (SELECT id, unnest(doc ->> '$.link[*].other.reference') AS link FROM records)
    WHERE link LIKE 'Patient/_%'
),
connected(patient_id, reached) AS (
    SELECT id, id FROM (SELECT id FROM records UNION SELECT other FROM links)
    UNION
    SELECT patient_id, other
    FROM connected JOIN (FROM links UNION SELECT other, id FROM links) ON reached = id
)
SELECT
    patient_id,
    min(reached) AS master_id,
    count(*) AS cluster_size,
    patient_id IN (SELECT id FROM records) AS has_record
FROM connected
GROUP BY patient_id
