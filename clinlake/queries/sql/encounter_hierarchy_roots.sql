WITH RECURSIVE nested AS (
    SELECT
        id AS encounter_id,
        regexp_replace(doc ->> '$.partOf.reference', '^Encounter/', '') AS parent_id
    FROM daily_payloads WHERE resource_name = 'Encounter' AND is_latest
),
rooted AS (
    SELECT encounter_id, encounter_id AS root_id, 0::bigint AS depth
    FROM nested WHERE parent_id IS NULL OR parent_id NOT IN (SELECT encounter_id FROM nested)
    UNION ALL
    SELECT nested.encounter_id, root_id, depth + 1
    FROM rooted JOIN nested ON parent_id = rooted.encounter_id
)
SELECT * FROM nested LEFT JOIN rooted USING (encounter_id)
