-- uses: usable_readings
WITH fits AS (
    SELECT
        sensor_id,
        if(count(*) >= 10 AND count(DISTINCT temperature_c) >= 2, 'line', 'mean') AS fit,
        regr_slope(humidity_pct, temperature_c) AS slope,
        regr_intercept(humidity_pct, temperature_c) AS intercept,
        avg(humidity_pct) AS mean
    FROM usable_readings
    WHERE humidity_pct BETWEEN 0 AND 100
    GROUP BY sensor_id
)
SELECT
    reading_id, sensor_id, temperature_c,
    coalesce(fit, 'none') AS method,
    if(fit = 'line', least(100, greatest(0, intercept + slope * temperature_c)), mean) AS filled_humidity_pct
FROM usable_readings LEFT JOIN fits USING (sensor_id)
WHERE (humidity_pct BETWEEN 0 AND 100) IS NOT TRUE
