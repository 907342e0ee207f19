-- uses: record_outcomes
SELECT measure, count(outcome) AS total
FROM (SELECT unnest(['V' || n FOR n IN range(1, 15)] || ['expired', 'duplicate', 'counted']) AS measure)
LEFT JOIN record_outcomes ON outcome = measure
GROUP BY measure
UNION ALL
SELECT 'read', count(*) FROM event_log
UNION ALL
SELECT 'windows', count(DISTINCT (sensor_id, window_start)) FROM record_outcomes WHERE outcome = 'counted'
