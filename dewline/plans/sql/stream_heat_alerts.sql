-- uses: arrivals
WITH taken AS (
    SELECT *, CASE WHEN temperature_c > 30 THEN 'raised' WHEN temperature_c < 29 THEN 'cleared' END AS alert_state
    FROM arrivals
    WHERE temperature_c BETWEEN -50 AND 80
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY sensor_id ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
changes AS (
    SELECT *
    FROM taken
    WHERE alert_state IS NOT NULL
    QUALIFY alert_state <> lag(alert_state, 1, 'cleared') OVER (PARTITION BY sensor_id ORDER BY arrival)
)
SELECT
    sensor_id,
    row_number() OVER (PARTITION BY sensor_id ORDER BY arrival) AS change_number,
    alert_state, event_id, event_time, temperature_c
FROM changes
