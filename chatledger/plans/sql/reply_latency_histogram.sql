-- Distinct outbound ids per whole hour until the user's first later reply to the same line (NULL: no reply, or no address).
WITH m AS (
  SELECT * FROM raw_messages
  WHERE direction IN ('inbound', 'outbound') AND masked_from_addr IS NOT NULL
    AND masked_addressees IS NOT NULL AND inserted_at IS NOT NULL
), o AS (
  SELECT uuid, masked_from_addr AS line, masked_addressees AS usr, inserted_at FROM m WHERE direction = 'outbound'
), i AS (
  SELECT masked_addressees AS line, masked_from_addr AS usr, inserted_at FROM m WHERE direction = 'inbound'
), g AS (
  SELECT o.uuid, o.inserted_at, min(i.inserted_at) AS reply
  FROM o LEFT JOIN i ON i.line = o.line AND i.usr = o.usr AND i.inserted_at > o.inserted_at
  GROUP BY o.uuid, o.inserted_at, o.line, o.usr
), h AS (
  SELECT DISTINCT uuid,
         CAST(floor((epoch_us(reply) - epoch_us(inserted_at)) / 3600000000.0) AS BIGINT) AS reply_hours
  FROM g
  UNION
  SELECT uuid, NULL FROM raw_messages
  WHERE direction = 'outbound' AND inserted_at IS NOT NULL AND (masked_from_addr IS NULL OR masked_addressees IS NULL)
)
SELECT reply_hours, count(*) AS messages FROM h GROUP BY 1
