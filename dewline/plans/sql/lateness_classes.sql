-- uses: arrivals
SELECT
    msg_partition, msg_offset, sensor_id, window_end,
    CASE WHEN appended_at >= expiry THEN 'expired' WHEN appended_at >= window_end THEN 'late' ELSE 'on_time' END
        AS by_log_clock,
    CASE WHEN fleet_clock >= expiry THEN 'expired' WHEN fleet_clock >= window_end THEN 'late' ELSE 'on_time' END
        AS by_fleet_clock,
    CASE WHEN sensor_clock >= expiry THEN 'expired' WHEN sensor_clock >= window_end THEN 'late' ELSE 'on_time' END
        AS by_sensor_clock
FROM (SELECT *, window_end + INTERVAL 60 SECOND AS expiry FROM arrivals)
