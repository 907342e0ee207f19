-- uses: distinct_events
SELECT
    event_id,
    count(*) AS uses,
    count(DISTINCT sensor_id) AS sensors,
    max(own_uses) AS max_uses_per_sensor,
    min(event_time) AS first_event_time,
    max(event_time) AS last_event_time
FROM (SELECT *, count(*) OVER (PARTITION BY event_id, sensor_id) AS own_uses FROM distinct_events)
GROUP BY event_id
HAVING uses > 1
