WITH times AS (
    SELECT message_uuid, max(timestamp) FILTER (status = 'sent') AS sent_at, max(timestamp) FILTER (status = 'delivered') AS delivered_at,
           max(timestamp) FILTER (status = 'read') AS read_at
    FROM raw_statuses GROUP BY message_uuid
), ms AS (SELECT m.*, sent_at, delivered_at, read_at FROM raw_messages m LEFT JOIN times ON uuid = message_uuid WHERE direction = 'outbound')
SELECT content, count(DISTINCT uuid) AS messages, count(DISTINCT uuid) FILTER (sent_at IS NOT NULL) AS sent,
       count(DISTINCT uuid) FILTER (delivered_at IS NOT NULL) AS delivered, count(DISTINCT uuid) FILTER (read_at IS NOT NULL) AS read,
       count(DISTINCT uuid) FILTER (EXISTS (
           FROM raw_messages r WHERE r.direction = 'inbound' AND r.masked_from_addr = ms.masked_addressees AND r.masked_addressees = ms.masked_from_addr
           AND r.inserted_at > ms.inserted_at AND r.inserted_at <= ms.inserted_at + INTERVAL 24 HOUR)) AS answered
FROM ms WHERE content IS NOT NULL AND inserted_at >= TIMESTAMP '2024-01-01' GROUP BY content
