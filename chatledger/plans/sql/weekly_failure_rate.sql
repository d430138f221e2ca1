-- Per bot line and week key since 2024: sent outbound ids, how many failed, and the share.
WITH latest AS (
  SELECT message_uuid,
         max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
         max(CASE WHEN status = 'failed' THEN "timestamp" END) AS failed_at
  FROM raw_statuses GROUP BY message_uuid
), ms AS (
  SELECT m.*, p.sent_at, p.failed_at
  FROM raw_messages m LEFT JOIN latest p ON m.uuid = p.message_uuid
)
SELECT masked_from_addr AS line, CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT) AS week,
       count(DISTINCT uuid) AS sent,
       count(DISTINCT CASE WHEN failed_at IS NOT NULL THEN uuid END) AS failed,
       CAST(count(DISTINCT CASE WHEN failed_at IS NOT NULL THEN uuid END) AS DOUBLE) / NULLIF(count(DISTINCT uuid), 0)
         AS failure_rate
FROM ms
WHERE direction = 'outbound' AND inserted_at >= TIMESTAMP '2024-01-01 00:00:00' AND sent_at IS NOT NULL
GROUP BY 1, 2
