SELECT
    rank() OVER (ORDER BY execution_timestamp DESC) AS recency_rank,
    execution_timestamp, resource_name, api_url_or_params, status,
    records_read, pages_read, records_written,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    string_split(error_message, chr(10))[1] AS error_summary
FROM execution_log
