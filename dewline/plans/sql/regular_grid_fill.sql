-- uses: series_points
WITH neighbours AS (
    SELECT sensor_id, a.event_time AS t0, b.event_time AS t1, a.temperature_c AS c0, b.temperature_c AS c1
    FROM series_points AS a
    JOIN (SELECT * REPLACE (place - 1 AS place) FROM series_points) AS b USING (sensor_id, place)
    WHERE t1 <= t0 + INTERVAL 2 HOUR
)
SELECT sensor_id, event_time AS grid_time, temperature_c, false AS interpolated
FROM series_points
WHERE event_time = time_bucket(INTERVAL 15 MINUTE, event_time)
UNION ALL
SELECT sensor_id, t, c0 + (c1 - c0) * (epoch_us(t) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)), true
FROM (SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, t0), t1, INTERVAL 15 MINUTE)) AS t FROM neighbours)
WHERE t > t0
