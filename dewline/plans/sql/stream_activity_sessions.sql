-- uses: timely_uploads
WITH marked AS (
    SELECT
        *,
        event_time > lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) + INTERVAL 30 MINUTE AS starts
    FROM timely_uploads
)
SELECT sensor_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY event_time) AS run FROM marked)
GROUP BY sensor_id, run
