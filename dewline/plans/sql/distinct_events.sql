-- uses: arrivals
SELECT
    sensor_id, window_start, event_id, msg_partition, msg_offset, appended_at, event_time, location_name,
    temperature_c, humidity_pct
FROM arrivals
WHERE copy_number = 1
