-- uses: stream_distinct_events, usable_readings
WITH models AS (
    SELECT
        sensor_id,
        avg(temperature_c) AS mean_t,
        avg(humidity_pct) AS mean_h,
        var_pop(temperature_c) + 0.01 AS var_t,
        var_pop(humidity_pct) + 0.01 AS var_h,
        covar_pop(temperature_c, humidity_pct) AS cov
    FROM usable_readings
    WHERE humidity_pct BETWEEN 0 AND 100
    GROUP BY sensor_id
    HAVING count(*) >= 30
)
SELECT
    msg_partition, msg_offset, sensor_id, event_time,
    CASE WHEN isfinite(t) AND isfinite(h)
        THEN (t * t * var_h - 2 * t * h * cov + h * h * var_t) / (var_t * var_h - cov * cov)
    END AS score,
    score > 13.8 AS anomalous
FROM (
    SELECT *, temperature_c - mean_t AS t, humidity_pct - mean_h AS h
    FROM stream_distinct_events LEFT JOIN models USING (sensor_id)
)
