SELECT resource_name, records_read, records_written, pages_read, status
FROM execution_log
QUALIFY rank() OVER (ORDER BY execution_timestamp DESC) = 1
