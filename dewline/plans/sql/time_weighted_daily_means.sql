-- uses: usable_readings
WITH held AS (
    SELECT *, least(
        lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id), event_time + INTERVAL 30 MINUTE
    ) AS until
    FROM usable_readings
),
pieces AS (
    SELECT
        *,
        epoch_us(least(until, (utc_date + 1)::TIMESTAMP))
            - epoch_us(greatest(event_time, utc_date::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([event_time::DATE, event_time::DATE + 1]) AS utc_date FROM held)
)
SELECT
    sensor_id,
    utc_date,
    sum(micros) / 1e6 AS covered_s,
    sum(micros * temperature_c) / sum(micros) AS mean_temperature_c,
    sum(if(temperature_c > 30, micros, 0)) / 1e6 AS above_limit_s
FROM pieces
WHERE micros > 0
GROUP BY ALL
