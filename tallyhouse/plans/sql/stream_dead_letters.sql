-- The rejected messages.
SELECT topic, partition_no, msg_offset, reason, hex(payload) AS payload_hex
FROM judged_messages
WHERE reason IS NOT NULL
