WITH changes AS (
    SELECT
        resource_name,
        count(source_hash) AS source_keys,
        count(*) FILTER (change_kind IN ('new', 'reopened')) AS new_keys,
        count(*) FILTER (change_kind = 'changed') AS changed_keys,
        coalesce(sum(current_rows) FILTER (change_kind = 'changed'), 0)::bigint AS closed,
        count(*) FILTER (change_kind != 'changed' AND current_rows > 1) AS duplicate_current_ids
    FROM (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) AS r(resource_name)
    LEFT JOIN key_changes USING (resource_name)
    GROUP BY ALL
)
SELECT
    resource_name,
    (SELECT count(*) FROM bronze WHERE resource_name = changes.resource_name) AS bronze_rows,
    source_keys,
    new_keys,
    changed_keys,
    count(record_hash) + new_keys + changed_keys AS total_records,
    count(*) FILTER (is_current) + new_keys + changed_keys - closed AS current_records,
    count(*) FILTER (NOT is_current) + closed AS historical_records,
    count(record_hash) - count(business_key) AS null_key_records,
    duplicate_current_ids
FROM changes LEFT JOIN silver USING (resource_name)
GROUP BY resource_name, source_keys, new_keys, changed_keys, closed, duplicate_current_ids
