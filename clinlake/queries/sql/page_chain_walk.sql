WITH RECURSIVE linked AS (
    SELECT
        file_path, resource_name, extraction_timestamp, page_number, request_url, next_url,
        count(*) OVER (PARTITION BY resource_name, extraction_timestamp) AS fetch_pages
    FROM bundles
),
walk AS (
    SELECT *, 0::bigint AS steps FROM linked WHERE page_number = 1
    UNION
    SELECT linked.*, steps + 1
    FROM walk JOIN linked USING (resource_name, extraction_timestamp)
    WHERE linked.request_url = walk.next_url AND steps < walk.fetch_pages
)
SELECT file_path, linked.next_url, min(steps) AS hops, min(steps) IS NOT NULL AS reachable
FROM linked LEFT JOIN walk USING (file_path)
GROUP BY ALL
