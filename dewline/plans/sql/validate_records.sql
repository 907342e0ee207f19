-- uses: checked_events
SELECT msg_partition, msg_offset, rule IS NULL AS valid, rule FROM checked_events
