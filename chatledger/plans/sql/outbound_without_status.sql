-- Outbound message rows without any status row.
SELECT m.* FROM raw_messages m
WHERE m.direction = 'outbound'
  AND NOT EXISTS (SELECT 1 FROM raw_statuses s WHERE s.message_uuid = m.uuid)
