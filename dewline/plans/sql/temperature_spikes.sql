-- uses: usable_readings
SELECT
    reading_id, sensor_id, event_time, temperature_c,
    count(*) OVER baseline AS baseline_readings,
    avg(temperature_c) OVER baseline AS baseline_mean_c,
    (temperature_c - baseline_mean_c) / sqrt(var_pop(temperature_c) OVER baseline + 0.05) AS score
FROM usable_readings
WINDOW baseline AS (
    PARTITION BY sensor_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_readings >= 5 AND abs(score) > 5
