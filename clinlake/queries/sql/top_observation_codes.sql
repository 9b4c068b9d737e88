SELECT
    row_number() OVER (
        ORDER BY observation_count DESC, observation_code NULLS FIRST,
            observation_display NULLS FIRST
    ) AS position,
    *
FROM (
    SELECT observation_code, observation_display, count(*) AS observation_count
    FROM observations GROUP BY ALL
)
QUALIFY position <= 20
