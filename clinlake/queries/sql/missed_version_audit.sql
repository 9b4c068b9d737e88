WITH numbered AS (
    SELECT DISTINCT resource_name, id AS business_key, try_cast(version_id AS bigint) AS version
    FROM (SELECT *, doc ->> '$.meta.versionId' AS version_id FROM payloads)
    WHERE id IS NOT NULL AND regexp_full_match(version_id, '\d{1,18}')
),
steps AS (
    SELECT *, version - lag(version) OVER chain - 1 AS skipped
    FROM numbered
    WINDOW chain AS (PARTITION BY resource_name, business_key ORDER BY version)
)
SELECT
    resource_name, business_key, min(version) AS first_version, max(version) AS last_version,
    count(*) AS versions_seen, sum(skipped)::bigint AS versions_missed
FROM steps
GROUP BY ALL
HAVING versions_missed > 0
