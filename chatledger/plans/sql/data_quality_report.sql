-- Number of rows each data-quality check returns, plus NULL direction and NULL status rows.
WITH f AS (
  SELECT message_uuid,
         min(CASE WHEN status = 'sent' THEN inserted_at END) AS sent_time,
         min(CASE WHEN status = 'delivered' THEN inserted_at END) AS delivered_time,
         min(CASE WHEN status = 'read' THEN inserted_at END) AS read_time,
         min(CASE WHEN status = 'deleted' THEN inserted_at END) AS deleted_time
  FROM raw_statuses GROUP BY message_uuid
), ranked AS (
  SELECT status, rank() OVER (PARTITION BY message_uuid ORDER BY inserted_at) AS rnk FROM raw_statuses
)
SELECT 'duplicate_statuses' AS "check", (SELECT count(*) FROM (
    SELECT 1 FROM raw_statuses GROUP BY message_uuid, status, inserted_at HAVING count(*) > 1)) AS failing_rows
UNION ALL SELECT 'out_of_order_statuses', (SELECT count(*) FROM f
  WHERE delivered_time < sent_time OR read_time < delivered_time OR deleted_time < sent_time OR deleted_time < delivered_time)
UNION ALL SELECT 'read_before_sent', (SELECT count(*) FROM f WHERE read_time < sent_time)
UNION ALL SELECT 'delivered_first', (SELECT count(*) FROM ranked WHERE status = 'delivered' AND rnk = 1)
UNION ALL SELECT 'invalid_directions', (SELECT count(*) FROM raw_messages
  WHERE direction IS NOT NULL AND direction NOT IN ('inbound', 'outbound'))
UNION ALL SELECT 'invalid_statuses', (SELECT count(*) FROM raw_statuses
  WHERE status IS NOT NULL AND status NOT IN ('sent', 'delivered', 'read', 'failed', 'deleted'))
UNION ALL SELECT 'orphan_statuses', (SELECT count(*) FROM raw_statuses s
  WHERE NOT EXISTS (SELECT 1 FROM raw_messages m WHERE m.uuid = s.message_uuid))
UNION ALL SELECT 'outbound_without_status', (SELECT count(*) FROM raw_messages m
  WHERE m.direction = 'outbound' AND NOT EXISTS (SELECT 1 FROM raw_statuses s WHERE s.message_uuid = m.uuid))
UNION ALL SELECT 'repeated_message_rows', (SELECT count(*) FROM (
    SELECT uuid FROM raw_messages GROUP BY uuid HAVING count(*) > 1))
UNION ALL SELECT 'address_role_overlap', (SELECT count(*) FROM (
    SELECT direction, masked_from_addr FROM raw_messages
    WHERE direction IN ('inbound', 'outbound') AND masked_from_addr IS NOT NULL
    INTERSECT
    SELECT direction, masked_addressees FROM raw_messages
    WHERE direction IN ('inbound', 'outbound') AND masked_addressees IS NOT NULL))
UNION ALL SELECT 'null_direction', (SELECT count(*) FROM raw_messages WHERE direction IS NULL)
UNION ALL SELECT 'null_status', (SELECT count(*) FROM raw_statuses WHERE status IS NULL)
