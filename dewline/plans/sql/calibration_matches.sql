-- uses: usable_readings
SELECT
    inspection_id, checks.sensor_id, reading_id, event_time, temperature_c,
    temperature_c - reference_temperature_c AS error_c
FROM sensor_inspections AS checks LEFT JOIN usable_readings AS readings
    ON readings.sensor_id = checks.sensor_id
    AND epoch_us(event_time) BETWEEN epoch_us(inspected_at) - 1800000000 AND epoch_us(inspected_at)
QUALIFY row_number() OVER (PARTITION BY inspection_id ORDER BY event_time DESC, reading_id DESC) = 1
