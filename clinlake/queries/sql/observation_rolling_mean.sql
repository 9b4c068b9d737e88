SELECT *, count(*) OVER last_week AS window_readings, avg(value) OVER last_week AS window_mean
FROM readings
WINDOW last_week AS (
    PARTITION BY patient_id, observation_code, observation_unit
    ORDER BY observed_at RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND CURRENT ROW
)
