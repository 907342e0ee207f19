-- uses: arrivals
SELECT
    sensor_id,
    count(*) AS records,
    count(DISTINCT msg_partition) AS partition_count,
    first(msg_partition ORDER BY in_partition DESC, msg_partition) AS home_partition,
    count(*) - max(in_partition) AS stray_records,
    count(*) FILTER (msg_key IS DISTINCT FROM encode(sensor_id)) AS wrong_key_records,
    count(*) FILTER (event_time < sensor_clock) AS out_of_order_records
FROM (SELECT *, count(*) OVER (PARTITION BY sensor_id, msg_partition) AS in_partition FROM arrivals)
GROUP BY sensor_id
