-- message_status rows whose direction is non-NULL and neither inbound nor outbound.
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
SELECT * FROM ms WHERE direction IS NOT NULL AND direction NOT IN ('inbound', 'outbound')
