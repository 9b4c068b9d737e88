WITH holders AS (
    SELECT
        id, patient_id, unnest(parts) AS holder,
        generate_subscripts(parts, 1) - 1 AS component_index
    FROM (
        SELECT *, list_prepend(doc, json_extract(doc, '$.component[*]')) AS parts
        FROM daily_payloads WHERE resource_name = 'Observation' AND is_latest
    )
),
candidates AS (
    SELECT *, holder ->> path AS value_text
    FROM holders, (
        VALUES (1, 'quantity', '$.valueQuantity.value'), (2, 'string', '$.valueString'),
            (3, 'boolean', '$.valueBoolean'),
            (4, 'concept', '$.valueCodeableConcept.coding[0].code')
    ) AS kinds(preference, value_type, path)
)
SELECT
    id AS observation_id, component_index, patient_id,
    holder ->> '$.code.coding[0].code' AS value_code,
    value_type, value_text,
    if(value_type = 'quantity', holder ->> '$.valueQuantity.unit', NULL) AS value_unit
FROM candidates
WHERE value_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, component_index ORDER BY preference) = 1
