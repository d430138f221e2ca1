-- Ids with both a sent and a failed status row, with their latest event times.
SELECT message_uuid,
       max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
       max(CASE WHEN status = 'failed' THEN "timestamp" END) AS failed_at
FROM raw_statuses
GROUP BY message_uuid
HAVING count(CASE WHEN status = 'sent' THEN 1 END) > 0 AND count(CASE WHEN status = 'failed' THEN 1 END) > 0
