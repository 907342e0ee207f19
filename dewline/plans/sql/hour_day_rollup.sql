SELECT
    sensor_id,
    grain,
    date_trunc(grain, make_timestamp(epoch_us(window_start))) AS period_start,
    count(DISTINCT window_start) AS windows,
    sum(partials.event_count)::BIGINT AS event_count,
    sum(temperature_sum) / sum(partials.event_count) AS avg_temperature_c,
    max(temperature_max) AS max_temperature_c,
    sum(humidity_sum) / sum(partials.event_count) AS avg_humidity_pct
FROM (SELECT DISTINCT *, unnest(['hour', 'day']) AS grain FROM window_partials) AS partials
WHERE partials.event_count > 0 AND isfinite(temperature_sum) AND isfinite(temperature_max) AND isfinite(humidity_sum)
GROUP BY ALL
