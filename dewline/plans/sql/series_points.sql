-- The mean temperature per sensor and instant, numbered in time order.
-- uses: usable_readings
SELECT
    sensor_id,
    event_time,
    avg(temperature_c) AS temperature_c,
    row_number() OVER (PARTITION BY sensor_id ORDER BY event_time) AS place
FROM usable_readings
GROUP BY sensor_id, event_time
