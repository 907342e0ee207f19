-- uses: arrivals
SELECT
    sensor_id,
    len(lags) AS event_count,
    lags[1] AS min_lag_us,
    lags[(len(lags) + 1) // 2] AS median_lag_us,
    lags[-1] AS max_lag_us,
    CASE WHEN median_lag_us > 5000000 THEN 'slow' WHEN median_lag_us < -5000000 THEN 'fast' ELSE 'ok' END AS clock_state
FROM (
    SELECT sensor_id, list_sort(list(epoch_us(appended_at) - epoch_us(emitted_at))) AS lags
    FROM arrivals
    WHERE copy_number = 1
    GROUP BY sensor_id
)
