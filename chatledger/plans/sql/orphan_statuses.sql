-- Status rows that refer to no existing message.
SELECT s.* FROM raw_statuses s
WHERE NOT EXISTS (SELECT 1 FROM raw_messages m WHERE m.uuid = s.message_uuid)
