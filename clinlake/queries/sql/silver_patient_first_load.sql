SELECT * EXCLUDE (load_day, is_latest, opening), opening.*
FROM patient_records
WHERE is_latest
