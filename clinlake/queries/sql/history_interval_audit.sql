SELECT
    resource_name,
    business_key,
    count(*) AS versions,
    count(*) FILTER (is_current) AS current_rows,
    count(*) - count(is_current) AS unflagged_rows,
    count(*) FILTER (effective_start_date > earlier_end) AS gaps,
    count(*) FILTER (effective_start_date < earlier_end) AS "overlaps"
FROM (
    SELECT *, lag(effective_end_date) OVER (
        PARTITION BY resource_name, business_key ORDER BY effective_start_date, effective_end_date
    ) AS earlier_end
    FROM silver
)
GROUP BY ALL
HAVING gaps > 0 OR "overlaps" > 0 OR current_rows != 1
