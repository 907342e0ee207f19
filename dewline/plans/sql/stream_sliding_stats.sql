-- uses: timely_uploads
SELECT
    sensor_id,
    time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 60 MINUTE AS window_end,
    count(*) AS readings,
    min(temperature_c) AS min_temperature_c,
    avg(temperature_c) AS avg_temperature_c,
    max(temperature_c) AS max_temperature_c
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM timely_uploads WHERE temperature_c BETWEEN -50 AND 80)
GROUP BY ALL
