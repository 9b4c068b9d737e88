WITH calendar AS (
    SELECT resource_name, (DATE '2024-01-01' + unnest(range(366))::int) AS calendar_date
    FROM (VALUES ('Patient'), ('Encounter'), ('Observation'), ('Condition')) AS r(resource_name)
),
versions AS (
    SELECT
        resource_name, effective_start_date AS first_day, effective_end_date AS end_day,
        row_number() OVER (PARTITION BY resource_name, business_key ORDER BY effective_start_date)
            AS place
    FROM silver
)
SELECT
    resource_name,
    calendar_date,
    count(*) FILTER (first_day = calendar_date) AS opened,
    count(*) FILTER (end_day = calendar_date) AS closed,
    count(*) FILTER (first_day = calendar_date AND place = 1) AS new_keys,
    count(*) FILTER (first_day <= calendar_date AND calendar_date < end_day) AS valid_rows
FROM calendar LEFT JOIN versions USING (resource_name)
GROUP BY ALL
