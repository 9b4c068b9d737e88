WITH payload_items AS (
    SELECT
        'landed' AS layer, resource_name, entry ->> '$.resource.id' AS id,
        entry ->> '$.resource.subject.reference' AS patient_reference
    FROM page_entries
    UNION ALL
    SELECT 'bronze', resource_name, coalesce(id, resource_id), patient_reference FROM payloads
    UNION ALL
    SELECT unnest(if(is_current, ['silver', 'gold'], ['silver'])), resource_name, business_key,
        patient_reference
    FROM silver
),
items AS (
    SELECT
        *,
        coalesce(
            if(
                resource_name = 'Patient',
                id,
                nullif(regexp_extract('/' || patient_reference, '/Patient/([^/]*)', 1), '')
            ) IN (SELECT patient_id FROM patients WHERE patient_active = 'false'),
            false
        ) AS names_listed
    FROM payload_items
),
judged AS (
    SELECT
        *,
        if(id IS NULL, names_listed, bool_or(names_listed) OVER (PARTITION BY resource_name, id))
            AS is_erased
    FROM items
)
SELECT
    layer, resource_name,
    count(is_erased) AS items_before,
    count(*) FILTER (NOT is_erased) AS items_after
FROM (
    SELECT layer, unnest(['Patient', 'Encounter', 'Observation', 'Condition']) AS resource_name
    FROM unnest(['landed', 'bronze', 'silver', 'gold']) AS layers(layer)
)
LEFT JOIN judged USING (layer, resource_name)
GROUP BY ALL
