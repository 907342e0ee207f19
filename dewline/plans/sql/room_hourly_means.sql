-- uses: usable_readings
SELECT location_name, sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature_c) AS mean_c
FROM usable_readings
WHERE location_name IS NOT NULL
GROUP BY ALL
