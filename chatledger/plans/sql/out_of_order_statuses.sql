-- Messages whose statuses were recorded out of lifecycle order (four strict rules).
WITH f AS (
  SELECT message_uuid,
         min(CASE WHEN status = 'sent' THEN inserted_at END) AS sent_time,
         min(CASE WHEN status = 'delivered' THEN inserted_at END) AS delivered_time,
         min(CASE WHEN status = 'read' THEN inserted_at END) AS read_time,
         min(CASE WHEN status = 'deleted' THEN inserted_at END) AS deleted_time
  FROM raw_statuses GROUP BY message_uuid
)
SELECT * FROM f
WHERE (delivered_time IS NOT NULL AND sent_time IS NOT NULL AND delivered_time < sent_time)
   OR (read_time IS NOT NULL AND delivered_time IS NOT NULL AND read_time < delivered_time)
   OR (deleted_time IS NOT NULL AND sent_time IS NOT NULL AND deleted_time < sent_time)
   OR (deleted_time IS NOT NULL AND delivered_time IS NOT NULL AND deleted_time < delivered_time)
