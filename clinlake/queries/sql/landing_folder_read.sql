SELECT
    file_path,
    split_part(file_path, '/', 2) AS server,
    split_part(file_path, '/', 3) AS resource_name,
    split_part(file_path, '/', 4)::date AS landing_date,
    regexp_extract(file_path, '(\d+)\.json$', 1)::bigint AS source_page,
    readable,
    len(entries) AS entry_count,
    len([entry FOR entry IN entries IF (entry ->> '$.resource.id') IS NOT NULL]) AS entries_with_id,
    self_url,
    next_url
FROM bundles
