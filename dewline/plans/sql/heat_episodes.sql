-- uses: usable_readings
WITH marked AS (
    SELECT
        *,
        temperature_c <= 30 OR lag(temperature_c) OVER in_order <= 30
            OR event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTE AS starts
    FROM usable_readings
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY event_time, reading_id)
)
SELECT
    first(reading_id ORDER BY event_time, reading_id) AS first_reading_id,
    sensor_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS readings,
    max(temperature_c) AS peak_c,
    avg(temperature_c) AS mean_c
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS run FROM marked
)
GROUP BY sensor_id, run
HAVING peak_c > 30 AND ended_at >= started_at + INTERVAL 10 MINUTE
