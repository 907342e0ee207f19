-- uses: consume_aggregates
SELECT row_number() OVER (ORDER BY msg_offset, msg_partition) AS message_number, *
FROM consume_aggregates
QUALIFY message_number <= 100
