SELECT * EXCLUDE (load_day, is_latest, opening), opening.*
FROM observation_records
WHERE is_latest
