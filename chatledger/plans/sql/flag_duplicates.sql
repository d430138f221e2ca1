-- message_status with is_duplicate FALSE for later copies (word score 1 within ten minutes) and is_repeat its negation.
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
), m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         regexp_split_to_array(lower(coalesce(content, '')), '[^a-zA-Z0-9_]+') AS w
  FROM raw_messages WHERE content IS NOT NULL
), p AS (
  SELECT a.uuid AS uuid_1, b.uuid AS uuid_2,
         CAST(len(list_distinct(list_intersect(a.w, b.w))) AS DOUBLE)
           / len(list_distinct(list_concat(a.w, b.w))) AS similarity
  FROM m a JOIN m b
    ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
   AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
   AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
), r AS (SELECT DISTINCT uuid_2 AS uuid FROM p WHERE similarity = 1)
SELECT ms.*, (r.uuid IS NULL) AS is_duplicate, (r.uuid IS NOT NULL) AS is_repeat
FROM ms LEFT JOIN r ON ms.uuid = r.uuid
