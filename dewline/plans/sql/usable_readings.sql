-- Each logger reading once that has a sensor, a time and a plausible temperature.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature_c BETWEEN -50 AND 80
