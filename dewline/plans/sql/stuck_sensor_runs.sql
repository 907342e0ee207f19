-- uses: usable_readings
WITH marked AS (
    SELECT
        *,
        temperature_c <> lag(temperature_c) OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS starts
    FROM usable_readings
)
SELECT
    first(reading_id ORDER BY event_time, reading_id) AS first_reading_id,
    sensor_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS readings,
    temperature_c
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS run FROM marked
)
GROUP BY sensor_id, run, temperature_c
HAVING readings >= 6 AND ended_at >= started_at + INTERVAL 60 MINUTE
