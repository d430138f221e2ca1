WITH times AS (
    SELECT message_uuid, max(timestamp) FILTER (status = 'sent') AS sent_at, max(timestamp) FILTER (status = 'delivered') AS delivered_at,
           max(timestamp) FILTER (status = 'read') AS read_at
    FROM raw_statuses GROUP BY message_uuid
), ms AS (SELECT m.*, sent_at, delivered_at, read_at FROM raw_messages m LEFT JOIN times ON uuid = message_uuid WHERE direction = 'outbound'), rows_sent AS (
    SELECT *, delivered_at IS NOT NULL OR read_at IS NOT NULL AS reached FROM ms
    WHERE masked_addressees IS NOT NULL AND (sent_at IS NOT NULL OR delivered_at IS NOT NULL OR read_at IS NOT NULL)
), lasts AS (SELECT masked_addressees, max(inserted_at) FILTER (reached) AS last_reached_at FROM rows_sent GROUP BY ALL)
SELECT masked_addressees AS user, count(DISTINCT uuid) AS missed_messages, min(inserted_at) AS missed_since, last_reached_at
FROM rows_sent JOIN lasts USING (masked_addressees)
WHERE NOT reached AND (last_reached_at IS NULL OR inserted_at > last_reached_at) GROUP BY masked_addressees, last_reached_at
