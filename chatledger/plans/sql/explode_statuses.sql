-- One row per reached status of each outbound message inserted since 2024.
WITH latest AS (
  SELECT message_uuid,
         max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
         max(CASE WHEN status = 'delivered' THEN "timestamp" END) AS delivered_at,
         max(CASE WHEN status = 'read' THEN "timestamp" END) AS read_at,
         max(CASE WHEN status = 'failed' THEN "timestamp" END) AS failed_at,
         max(CASE WHEN status = 'deleted' THEN "timestamp" END) AS deleted_at
  FROM raw_statuses GROUP BY message_uuid
), ms AS (
  SELECT m.*, p.sent_at, p.delivered_at, p.read_at, p.failed_at, p.deleted_at
  FROM raw_messages m LEFT JOIN latest p ON m.uuid = p.message_uuid
), entries AS (
  SELECT CAST(strftime(inserted_at, '%Y%W') AS BIGINT) AS week, uuid, 'sent' AS status_label, sent_at AS timestamp_value, direction, inserted_at FROM ms
  UNION ALL SELECT CAST(strftime(inserted_at, '%Y%W') AS BIGINT), uuid, 'delivered', delivered_at, direction, inserted_at FROM ms
  UNION ALL SELECT CAST(strftime(inserted_at, '%Y%W') AS BIGINT), uuid, 'read', read_at, direction, inserted_at FROM ms
  UNION ALL SELECT CAST(strftime(inserted_at, '%Y%W') AS BIGINT), uuid, 'failed', failed_at, direction, inserted_at FROM ms
  UNION ALL SELECT CAST(strftime(inserted_at, '%Y%W') AS BIGINT), uuid, 'deleted', deleted_at, direction, inserted_at FROM ms
)
SELECT week, uuid, status_label, timestamp_value
FROM entries
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00' AND timestamp_value IS NOT NULL
