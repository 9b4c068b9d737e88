SELECT
    resource_name,
    ingestion_date,
    sum(len(entries))::bigint AS bronze_rows,
    sum(len([e FOR e IN entries IF (e ->> '$.resource.id') IS NOT NULL]))::bigint AS rows_with_id,
    count(*) FILTER (NOT readable) AS unreadable_pages
FROM bundles
GROUP BY ALL
