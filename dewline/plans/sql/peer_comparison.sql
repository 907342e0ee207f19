-- uses: room_hourly_means
SELECT
    location_name,
    sensor_id,
    hour_start,
    count(*) OVER room AS sensors,
    mean_c AS sensor_mean_c,
    median(mean_c) OVER room AS room_median_c,
    round(abs(mean_c - room_median_c), 6) > 2 AS deviant
FROM room_hourly_means
WINDOW room AS (PARTITION BY location_name, hour_start)
QUALIFY sensors >= 3
