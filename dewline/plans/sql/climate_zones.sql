-- uses: room_hourly_means, sensor_pair_correlation
WITH RECURSIVE reach AS (
    SELECT DISTINCT location_name, sensor_id, sensor_id AS other FROM room_hourly_means
    UNION
    SELECT location_name, sensor_id, if(other = sensor_a, sensor_b, sensor_a)
    FROM reach JOIN sensor_pair_correlation USING (location_name)
    WHERE correlation >= 0.9 AND other IN (sensor_a, sensor_b)
)
SELECT location_name, sensor_id, min(other) AS zone_id, count(*) AS zone_size FROM reach GROUP BY ALL
