SELECT
    resource_name,
    count(record_hash) AS total_records,
    count(*) FILTER (is_current) AS current_records,
    count(*) FILTER (NOT is_current) AS historical_records,
    count(record_hash) - count(is_current) AS unflagged_records,
    count(record_hash) - count(business_key) AS null_key_records,
    count(DISTINCT business_key) FILTER (current_rows > 1) AS duplicate_current_ids
FROM (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) AS r(resource_name)
LEFT JOIN (
    SELECT
        *,
        count(*) FILTER (is_current) OVER (PARTITION BY resource_name, business_key) AS current_rows
    FROM silver
) USING (resource_name)
GROUP BY ALL
