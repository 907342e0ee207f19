-- The recursion written out as a weighted sum. Points more than 64 half-lives old no longer show in a double.
-- uses: series_points
WITH terms AS (
    SELECT *, temperature_c * (1 - coalesce(pow(
        0.5, (epoch_us(event_time) - epoch_us(lag(event_time) OVER (PARTITION BY sensor_id ORDER BY place))) / 1.8e9
    ), 0)) AS term
    FROM series_points
)
SELECT
    now.sensor_id,
    now.event_time,
    now.temperature_c,
    sum(past.term * pow(0.5, (epoch_us(now.event_time) - epoch_us(past.event_time)) / 1.8e9)) AS smoothed_c
FROM series_points AS now JOIN terms AS past
    ON past.sensor_id = now.sensor_id AND past.event_time BETWEEN now.event_time - INTERVAL 32 HOUR AND now.event_time
GROUP BY ALL
