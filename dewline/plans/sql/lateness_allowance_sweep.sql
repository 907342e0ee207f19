-- uses: arrivals
WITH windows AS (
    SELECT
        allowance_s,
        sensor_id,
        count(event_id) AS events,
        count(*) FILTER (appended_at >= window_end + to_seconds(allowance_s)) AS lost
    FROM (SELECT unnest([0, 15, 30, 60, 120, 300, 900]) AS allowance_s) LEFT JOIN arrivals ON copy_number = 1
    GROUP BY allowance_s, sensor_id, window_start
)
SELECT
    allowance_s,
    sum(events - lost)::BIGINT AS kept_events,
    sum(lost)::BIGINT AS lost_events,
    count(*) FILTER (lost > 0) AS damaged_windows,
    count(*) FILTER (lost > 0 AND lost = events) AS empty_windows,
    count(DISTINCT sensor_id) FILTER (lost > 0) AS affected_sensors
FROM windows
GROUP BY allowance_s
