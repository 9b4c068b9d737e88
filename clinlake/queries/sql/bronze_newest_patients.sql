SELECT
    row_number() OVER (
        ORDER BY extraction_timestamp DESC, source_page, resource_id NULLS FIRST,
            resource_type NULLS FIRST
    ) AS position,
    resource_id, resource_type, extraction_timestamp, ingestion_date, source_page
FROM bronze_patient
QUALIFY position <= 20
