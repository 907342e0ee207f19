-- uses: arrivals, distinct_events
SELECT
    later.msg_partition, later.msg_offset, sensor_id, window_start, event_id, copy_number,
    kept.msg_partition AS kept_partition,
    kept.msg_offset AS kept_offset,
    epoch_us(later.appended_at) - epoch_us(kept.appended_at) AS gap_us,
    later.event_time <> kept.event_time
        OR later.temperature_c <> kept.temperature_c
        OR later.humidity_pct <> kept.humidity_pct AS conflicting
FROM arrivals AS later JOIN distinct_events AS kept USING (sensor_id, window_start, event_id)
WHERE copy_number > 1
