-- Valid records with their window, their place in arrival order and their place among the copies of their event.
-- uses: checked_events
SELECT
    msg_partition, msg_offset, appended_at, msg_key, event_id, sensor_id, location_name, event_time, emitted_at,
    temperature_c, humidity_pct,
    date_trunc('minute', event_time) AS window_start,
    window_start + INTERVAL 60 SECOND AS window_end,
    appended_at >= window_end + INTERVAL 60 SECOND AS expired,
    row_number() OVER (ORDER BY appended_at, msg_partition, msg_offset) AS arrival,
    row_number() OVER (
        PARTITION BY sensor_id, window_start, event_id ORDER BY appended_at, msg_partition, msg_offset
    ) AS copy_number,
    max(event_time) OVER (
        ORDER BY appended_at, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS fleet_clock,
    max(event_time) OVER (
        PARTITION BY sensor_id
        ORDER BY appended_at, msg_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS sensor_clock
FROM checked_events
WHERE rule IS NULL
