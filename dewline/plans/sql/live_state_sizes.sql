-- uses: arrivals
WITH held AS (
    SELECT *, date_trunc('minute', appended_at) AS taken, window_end + INTERVAL 60 SECOND AS released
    FROM arrivals
    WHERE copy_number = 1 AND NOT expired
)
SELECT
    minute,
    count(DISTINCT (sensor_id, window_start)) FILTER (event_id IS NOT NULL) AS open_windows,
    count(event_id) AS remembered_ids
FROM (SELECT taken AS minute FROM held UNION SELECT released FROM held)
LEFT JOIN held ON taken <= minute AND minute < released
GROUP BY minute
