SELECT
    row_number() OVER (
        ORDER BY condition_count DESC, condition_code NULLS FIRST, condition_display NULLS FIRST,
            condition_clinical_status NULLS FIRST
    ) AS position,
    *
FROM (
    SELECT condition_code, condition_display, condition_clinical_status, count(*) AS condition_count
    FROM conditions GROUP BY ALL
)
QUALIFY position <= 20
