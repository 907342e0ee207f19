-- uses: room_hourly_means
SELECT
    location_name,
    a.sensor_id AS sensor_a,
    b.sensor_id AS sensor_b,
    count(*) AS shared_hours,
    CASE WHEN least(stddev_pop(a.mean_c), stddev_pop(b.mean_c)) >= 0.001
        THEN corr(a.mean_c, b.mean_c)
    END AS correlation
FROM room_hourly_means AS a JOIN room_hourly_means AS b USING (location_name, hour_start)
WHERE a.sensor_id < b.sensor_id
GROUP BY ALL
HAVING shared_hours >= 24
