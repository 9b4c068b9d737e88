WITH compared AS (
    SELECT
        *,
        first(last_updated) OVER recency AS winner_updated,
        first(extraction_timestamp) OVER recency AS winner_extracted,
        max(last_updated) OVER (PARTITION BY resource_name, id) AS newest_updated
    FROM payloads
    WHERE id IS NOT NULL
    WINDOW recency AS (
        PARTITION BY resource_name, id
        ORDER BY extraction_timestamp DESC, resource_last_updated DESC NULLS LAST
    )
)
SELECT
    resource_name, id AS business_key, winner_updated, newest_updated,
    if(
        bool_or(last_updated = newest_updated AND extraction_timestamp = winner_extracted),
        'text_order', 'late_arrival'
    ) AS cause
FROM compared
WHERE winner_updated < newest_updated
GROUP BY ALL
