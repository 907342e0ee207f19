-- uses: event_panes
SELECT
    changelog_key, sensor_id, result.window_start, event_id, result.count, result.avg_temperature_c,
    result.max_temperature_c, result.avg_humidity_pct
FROM event_panes
