SELECT
    resource_name,
    row_number() OVER (PARTITION BY resource_name ORDER BY count(*) DESC, resource_id NULLS FIRST)
        AS position,
    resource_id,
    count(*) AS record_count
FROM bronze
GROUP BY resource_name, resource_id
HAVING count(*) > 1
QUALIFY position <= 20
