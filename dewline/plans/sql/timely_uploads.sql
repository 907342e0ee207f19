-- Each logger reading once that has a sensor and was uploaded within a day.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
FROM sensor_readings
WHERE sensor_id IS NOT NULL AND epoch_us(emitted_at) - epoch_us(sensor_readings.event_time) BETWEEN 0 AND 86400000000
