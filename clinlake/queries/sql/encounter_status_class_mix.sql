SELECT
    *,
    row_number() OVER (
        ORDER BY encounter_count DESC, encounter_status NULLS FIRST, encounter_class NULLS FIRST
    ) AS position
FROM (
    SELECT encounter_status, encounter_class, count(*) AS encounter_count
    FROM encounters GROUP BY ALL
)
