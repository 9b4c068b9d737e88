WITH checked AS (
    SELECT *, next_url IS NOT NULL AND NOT EXISTS (
        FROM landed_pages
        WHERE resource_name = page.resource_name
            AND extraction_timestamp = page.extraction_timestamp
            AND page_number = page.page_number + 1
            AND request_url = page.next_url
    ) AS is_broken
    FROM bundles AS page
)
SELECT
    resource_name,
    extraction_timestamp,
    count(*) AS pages,
    count(*) FILTER (NOT readable) AS unreadable_pages,
    greatest(max(page_number), 0) - count(DISTINCT page_number) FILTER (page_number >= 1)
        AS missing_pages,
    count(*) - count(next_url) AS pages_without_next,
    count(*) FILTER (is_broken) AS broken_links,
    sum(len(entries))::bigint AS entries,
    unreadable_pages + missing_pages + broken_links = 0 AND pages_without_next = 1 AS complete
FROM checked
GROUP BY resource_name, extraction_timestamp
