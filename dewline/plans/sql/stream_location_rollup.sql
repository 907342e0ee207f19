-- uses: latest_aggregates
SELECT
    location_name,
    date_trunc('hour', try_strptime(window_start, '%Y-%m-%dT%H:%M:%S+00:00')) AS hour_start,
    count(*) AS windows,
    sum(count)::BIGINT AS event_count,
    sum(latest.avg_temperature_c * count) / sum(count) AS avg_temperature_c,
    max(latest.max_temperature_c) AS max_temperature_c,
    sum(latest.avg_humidity_pct * count) / sum(count) AS avg_humidity_pct
FROM latest_aggregates AS latest LEFT JOIN sensor_registry USING (sensor_id)
WHERE changelog_key = sensor_id || '|' || window_start
    AND len(window_start) = 25 AND hour_start IS NOT NULL AND count > 0
    AND isfinite(latest.avg_temperature_c) AND isfinite(latest.max_temperature_c) AND isfinite(latest.avg_humidity_pct)
GROUP BY location_name, hour_start
