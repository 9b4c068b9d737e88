SELECT * EXCLUDE (load_day, is_latest, opening), opening.*
FROM condition_records
WHERE is_latest
