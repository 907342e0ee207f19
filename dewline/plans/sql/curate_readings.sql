-- uses: usable_readings, stuck_sensor_runs, temperature_spikes, calibration_matches
WITH placed AS (
    SELECT reading_id, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, reading_id) AS place
    FROM usable_readings
), stuck AS (
    SELECT member.reading_id
    FROM stuck_sensor_runs AS runs
    JOIN placed AS head ON head.reading_id = runs.first_reading_id
    JOIN placed AS member
        ON member.sensor_id = head.sensor_id AND member.place BETWEEN head.place AND head.place + runs.readings - 1
), graded AS (
    SELECT DISTINCT reading_id, sensor_id, make_timestamp(epoch_us(event_time)) AS event_time, temperature_c, CASE
        WHEN sensor_id IS NULL OR event_time IS NULL OR temperature_c IS NULL THEN 'incomplete'
        WHEN temperature_c NOT BETWEEN -50 AND 80 THEN 'impossible'
        WHEN reading_id IN (SELECT reading_id FROM stuck) THEN 'stuck'
        WHEN reading_id IN (SELECT reading_id FROM temperature_spikes) THEN 'spike'
        ELSE 'good'
    END AS quality
    FROM sensor_readings
), checks AS (
    SELECT inspection_id, matches.sensor_id, make_timestamp(epoch_us(inspected_at)) AS checked_at, error_c
    FROM calibration_matches AS matches JOIN sensor_inspections USING (inspection_id)
    WHERE isfinite(error_c) AND reading_id IN (SELECT reading_id FROM graded WHERE quality = 'good')
)
SELECT graded.*, inspection_id, if(quality = 'good', temperature_c - coalesce(error_c, 0), NULL) AS calibrated_c
FROM graded LEFT JOIN checks ON checks.sensor_id = graded.sensor_id AND checked_at <= event_time AND quality = 'good'
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY checked_at DESC, inspection_id DESC) = 1
