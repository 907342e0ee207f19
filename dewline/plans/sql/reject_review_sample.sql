-- uses: checked_events
SELECT
    msg_partition,
    msg_offset,
    rule,
    (row_number() OVER (PARTITION BY rule ORDER BY sha256('42:' || msg_partition || ':' || msg_offset)))::INT AS place,
    count(*) OVER (PARTITION BY rule) AS rule_total,
    rule_total / least(rule_total, 20) AS weight
FROM checked_events
WHERE rule IS NOT NULL
QUALIFY place <= 20
