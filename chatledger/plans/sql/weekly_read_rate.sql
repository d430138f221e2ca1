-- Weekly share of sent outbound messages that were read, since 2024.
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
)
SELECT CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT) AS week,
       CAST(count(DISTINCT CASE WHEN read_at IS NOT NULL THEN uuid END) AS DOUBLE)
         / NULLIF(count(DISTINCT uuid), 0) AS read_msgs_of_non_failed
FROM ms
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00' AND sent_at IS NOT NULL
GROUP BY 1
