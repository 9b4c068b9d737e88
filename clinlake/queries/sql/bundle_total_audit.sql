SELECT
    resource_name,
    extraction_timestamp,
    max(try_cast(total AS bigint)) FILTER (regexp_full_match(total, '\d{1,18}')) AS announced,
    sum(len(entries))::bigint AS landed,
    landed - announced AS difference
FROM (SELECT *, doc ->> '$.total' AS total FROM bundles)
GROUP BY resource_name, extraction_timestamp
HAVING difference != 0
