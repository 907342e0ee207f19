WITH placed AS (
    SELECT DISTINCT reading_id, sensor_id, location_name, make_timestamp(epoch_us(event_time)) AS event_time
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND location_name IS NOT NULL AND sensor_readings.event_time IS NOT NULL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id)
            - row_number() OVER (PARTITION BY sensor_id, location_name ORDER BY event_time, reading_id) AS stay
    FROM placed
)
SELECT
    first(reading_id ORDER BY event_time, reading_id) AS first_reading_id,
    sensor_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS readings,
    location_name
FROM numbered
GROUP BY sensor_id, location_name, stay
