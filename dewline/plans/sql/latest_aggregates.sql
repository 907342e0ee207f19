-- uses: last_changes
SELECT * EXCLUDE (status, msg_partition, msg_offset), msg_partition, msg_offset FROM last_changes WHERE status = 'ok'
