-- uses: arrivals
SELECT
    sensor_id, event_time, location_name, temperature_c, humidity_pct,
    count(*) OVER (PARTITION BY sensor_id) AS records,
    max(appended_at) OVER (PARTITION BY sensor_id) AS last_seen_at,
    last_seen_at + INTERVAL 180 SECOND < max(appended_at) OVER () AS silent
FROM arrivals
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, arrival) = 1
