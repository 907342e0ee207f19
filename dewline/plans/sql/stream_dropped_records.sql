-- uses: arrivals
SELECT
    msg_partition, msg_offset, if(expired, 'expired', 'duplicate') AS reason, sensor_id, window_start, event_id,
    event_time, temperature_c, humidity_pct
FROM arrivals
WHERE expired OR copy_number > 1
