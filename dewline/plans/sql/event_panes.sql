-- Each window's result after each distinct event. Under any clock, the unexpired events come first.
-- uses: arrivals
WITH totals AS (
    SELECT
        *,
        count(*) OVER so_far AS n,
        count(*) OVER (PARTITION BY sensor_id, window_start) AS final_count,
        max(temperature_c) OVER so_far AS peak,
        (sum(if(isfinite(temperature_c), temperature_c, 0)::DECIMAL(38, 6)) OVER so_far)::DOUBLE
            + sum(if(isfinite(temperature_c), 0, temperature_c)) OVER so_far AS temperature_sum,
        (sum(if(isfinite(humidity_pct), humidity_pct, 0)::DECIMAL(38, 6)) OVER so_far)::DOUBLE
            + sum(if(isfinite(humidity_pct), 0, humidity_pct)) OVER so_far AS humidity_sum
    FROM arrivals
    WHERE copy_number = 1
    WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY arrival)
)
SELECT
    *,
    sensor_id || '|' || strftime(window_start, '%Y-%m-%dT%H:%M:%S+00:00') AS changelog_key,
    {
        sensor_id: sensor_id,
        window_start: strftime(window_start, '%Y-%m-%dT%H:%M:%S+00:00'),
        window_end: strftime(window_end, '%Y-%m-%dT%H:%M:%S+00:00'),
        count: n,
        avg_temperature_c: printf('%.2f', temperature_sum / n)::DOUBLE,
        max_temperature_c: peak,
        avg_humidity_pct: printf('%.2f', humidity_sum / n)::DOUBLE,
        schema_version: 1
    } AS result
FROM totals
