-- uses: distinct_events
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // (interval_s * 1000000::BIGINT) - 1 AS missed_events
FROM (
    SELECT
        sensor_id,
        lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
        event_time AS gap_end,
        if(interval_s > 0, interval_s, 60) AS interval_s
    FROM distinct_events LEFT JOIN sensor_registry USING (sensor_id)
)
WHERE gap_end > gap_start + to_seconds(3 * interval_s::BIGINT)
