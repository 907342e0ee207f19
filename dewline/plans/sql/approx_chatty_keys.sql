SELECT hex(msg_key) AS key_hex, count(*) AS record_estimate, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM event_log
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY record_estimate * 100 >= total_records
