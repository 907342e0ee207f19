WITH totals AS (
    SELECT
        sensor_id,
        date_trunc('minute', make_timestamp(epoch_us(window_start))) AS start,
        sum(event_count)::BIGINT AS n,
        max(temperature_max) AS peak,
        sum(if(isfinite(temperature_sum), temperature_sum, 0)::DECIMAL(38, 6))::DOUBLE
            + sum(if(isfinite(temperature_sum), 0, temperature_sum)) AS temperature,
        sum(if(isfinite(humidity_sum), humidity_sum, 0)::DECIMAL(38, 6))::DOUBLE
            + sum(if(isfinite(humidity_sum), 0, humidity_sum)) AS humidity
    FROM (SELECT DISTINCT * FROM window_partials)
    GROUP BY sensor_id, start
)
SELECT
    sensor_id,
    strftime(start, '%Y-%m-%dT%H:%M:%S+00:00') AS window_start,
    strftime(start + INTERVAL 60 SECOND, '%Y-%m-%dT%H:%M:%S+00:00') AS window_end,
    n AS count,
    CASE WHEN n <> 0 THEN printf('%.2f', temperature / n)::DOUBLE END AS avg_temperature_c,
    CASE WHEN n <> 0 THEN peak END AS max_temperature_c,
    CASE WHEN n <> 0 THEN printf('%.2f', humidity / n)::DOUBLE END AS avg_humidity_pct,
    1 AS schema_version
FROM totals
