-- uses: record_outcomes
SELECT
    sensor_id,
    count(*) AS records,
    count(*) FILTER (outcome LIKE 'V%') AS rejected,
    count(*) FILTER (outcome = 'expired') AS expired,
    count(*) FILTER (outcome = 'duplicate') AS duplicates,
    count(*) FILTER (outcome = 'counted' AND late) AS late,
    count(*) FILTER (outcome = 'counted' AND NOT late) AS on_time,
    first(outcome ORDER BY alike DESC, len(outcome), outcome) FILTER (outcome LIKE 'V%') AS top_rule
FROM (SELECT *, count(*) OVER (PARTITION BY sensor_id, outcome) AS alike FROM record_outcomes)
GROUP BY sensor_id
