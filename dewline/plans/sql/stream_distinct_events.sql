-- uses: arrivals
SELECT sensor_id, window_start, event_id, msg_partition, msg_offset, event_time, temperature_c, humidity_pct
FROM arrivals
WHERE copy_number = 1 AND NOT expired
