-- What the live job does with each event record.
-- uses: checked_events, arrivals
SELECT try(decode(msg_key)) AS sensor_id, NULL AS window_start, rule AS outcome, NULL AS late
FROM checked_events
WHERE rule IS NOT NULL
UNION ALL
SELECT
    sensor_id,
    window_start,
    CASE WHEN expired THEN 'expired' WHEN copy_number > 1 THEN 'duplicate' ELSE 'counted' END,
    appended_at >= window_end
FROM arrivals
