-- Per bot line and week key: distinct outbound ids, and those sent, delivered and read, since 2024.
WITH latest AS (
  SELECT message_uuid,
         max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
         max(CASE WHEN status = 'delivered' THEN "timestamp" END) AS delivered_at,
         max(CASE WHEN status = 'read' THEN "timestamp" END) AS read_at
  FROM raw_statuses GROUP BY message_uuid
), ms AS (
  SELECT m.*, p.sent_at, p.delivered_at, p.read_at
  FROM raw_messages m LEFT JOIN latest p ON m.uuid = p.message_uuid
)
SELECT masked_from_addr AS line, CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT) AS week,
       count(DISTINCT uuid) AS messages,
       count(DISTINCT CASE WHEN sent_at IS NOT NULL THEN uuid END) AS sent,
       count(DISTINCT CASE WHEN delivered_at IS NOT NULL THEN uuid END) AS delivered,
       count(DISTINCT CASE WHEN read_at IS NOT NULL THEN uuid END) AS "read"
FROM ms
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00'
GROUP BY 1, 2
