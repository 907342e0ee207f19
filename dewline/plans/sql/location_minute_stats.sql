-- uses: distinct_events
SELECT
    location_name,
    window_start,
    count(DISTINCT sensor_id) AS sensors,
    count(*) AS event_count,
    avg(temperature_c) AS avg_temperature_c,
    max(temperature_c) AS max_temperature_c,
    avg(humidity_pct) AS avg_humidity_pct,
    first(sensor_id ORDER BY temperature_c DESC, sensor_id) AS hottest_sensor
FROM distinct_events
WHERE isfinite(temperature_c) AND isfinite(humidity_pct)
GROUP BY location_name, window_start
