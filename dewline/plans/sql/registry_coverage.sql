-- uses: arrivals
SELECT
    sensor_id,
    coalesce(sent, 0) AS records,
    location_name AS registered_location,
    reported_location,
    CASE
        WHEN sensor_registry.sensor_id IS NULL THEN 'unregistered'
        WHEN sent IS NULL THEN 'silent'
        WHEN location_name <> reported_location THEN 'moved'
        ELSE 'ok'
    END AS status
FROM sensor_registry FULL JOIN (
    SELECT
        sensor_id,
        count(*) AS sent,
        arg_max(location_name, arrival) FILTER (location_name <> '') AS reported_location
    FROM arrivals
    GROUP BY sensor_id
) USING (sensor_id)
