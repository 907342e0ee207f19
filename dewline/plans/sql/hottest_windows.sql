SELECT
    location_name,
    (row_number() OVER (
        PARTITION BY location_name ORDER BY max_temperature_c DESC, window_start, sensor_id
    ))::INT AS place,
    sensor_id, window_start, max_temperature_c, event_count
FROM aggregate_store LEFT JOIN sensor_registry USING (sensor_id)
WHERE isfinite(max_temperature_c)
QUALIFY place <= 5
