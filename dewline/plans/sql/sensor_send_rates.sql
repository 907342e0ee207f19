-- uses: distinct_events
WITH timed AS (
    SELECT sensor_id, event_time, if(interval_s > 0, interval_s, 60) AS interval_s
    FROM distinct_events LEFT JOIN sensor_registry USING (sensor_id)
)
SELECT
    sensor_id,
    count(*) AS events,
    count(DISTINCT floor(epoch(event_time) / greatest(interval_s, 60))) AS active_periods,
    interval_s,
    events * interval_s / (active_periods * greatest(interval_s, 60)) AS relative_rate,
    relative_rate >= 2 AS shared
FROM timed
GROUP BY sensor_id, interval_s
