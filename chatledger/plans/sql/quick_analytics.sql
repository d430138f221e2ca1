-- Read rate, read-latency histogram and status counts in one tagged table.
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
  SELECT uuid, inserted_at, direction, 'sent' AS status, sent_at AS t FROM ms
  UNION ALL SELECT uuid, inserted_at, direction, 'delivered', delivered_at FROM ms
  UNION ALL SELECT uuid, inserted_at, direction, 'read', read_at FROM ms
  UNION ALL SELECT uuid, inserted_at, direction, 'failed', failed_at FROM ms
  UNION ALL SELECT uuid, inserted_at, direction, 'deleted', deleted_at FROM ms
)
SELECT '1' AS query_type, CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT) AS week, '' AS status,
       CAST(count(DISTINCT CASE WHEN read_at IS NOT NULL THEN uuid END) AS DOUBLE)
         / NULLIF(count(DISTINCT uuid), 0) AS read_msgs_of_non_failed
FROM ms
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00' AND sent_at IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT '2', date_sub('hour', sent_at, read_at), '', CAST(count(DISTINCT uuid) AS DOUBLE)
FROM ms
WHERE direction = 'outbound' AND sent_at IS NOT NULL AND read_at IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT '3', CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT), status, CAST(count(DISTINCT uuid) AS DOUBLE)
FROM entries
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00' AND t IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
