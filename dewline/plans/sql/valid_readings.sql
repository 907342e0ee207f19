-- uses: arrivals
SELECT
    msg_partition, msg_offset, event_id, sensor_id, location_name, event_time, emitted_at, temperature_c, humidity_pct
FROM arrivals
