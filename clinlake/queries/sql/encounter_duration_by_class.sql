SELECT
    encounter_class,
    date_trunc('month', encounter_date)::date AS start_month,
    count(*) AS encounters,
    avg(encounter_duration_minutes) AS mean_minutes,
    quantile_cont(encounter_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(encounter_duration_minutes, 0.9) AS p90_minutes,
    max(encounter_duration_minutes) AS max_minutes
FROM encounters
WHERE encounter_status = 'finished' AND encounter_duration_minutes >= 0
GROUP BY ALL
