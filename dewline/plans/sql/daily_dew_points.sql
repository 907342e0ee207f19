-- uses: usable_readings
SELECT
    location_name,
    event_time::DATE AS utc_date,
    count(*) AS readings,
    avg(dew_point) AS avg_dew_point_c,
    max(dew_point) AS max_dew_point_c,
    count(*) FILTER (temperature_c - dew_point < 4) AS near_condensation
FROM (
    SELECT
        *,
        ln(humidity_pct / 100) + 17.62 * temperature_c / (243.12 + temperature_c) AS g,
        243.12 * g / (17.62 - g) AS dew_point
    FROM usable_readings
    WHERE location_name IS NOT NULL AND humidity_pct > 0 AND humidity_pct <= 100
)
GROUP BY ALL
