SELECT DISTINCT
    o.id AS observation_id, e.id AS encounter_id, e.doc ->> '$.class.code' AS encounter_class
FROM payloads AS o
JOIN payloads AS e ON (o.doc ->> '$.encounter.reference') = 'Encounter/' || e.id
WHERE o.resource_name = 'Observation' AND e.resource_name = 'Encounter' AND o.id IS NOT NULL
    AND abs(epoch_us(o.extraction_timestamp) - epoch_us(e.extraction_timestamp)) <= 72 * 3600e6
