SELECT * EXCLUDE (load_day, is_latest, opening), opening.*
FROM encounter_records
WHERE is_latest
