-- Conversations between a user and a bot line: they end where nobody writes for more than 24 hours.
WITH r AS (
  SELECT DISTINCT CASE direction WHEN 'inbound' THEN masked_from_addr ELSE masked_addressees END AS usr,
         CASE direction WHEN 'inbound' THEN masked_addressees ELSE masked_from_addr END AS line,
         direction = 'inbound' AS inbound, uuid, inserted_at
  FROM raw_messages
  WHERE direction IN ('inbound', 'outbound') AND masked_from_addr IS NOT NULL AND masked_addressees IS NOT NULL
), g AS (
  SELECT *, coalesce(epoch_us(inserted_at) - lag(epoch_us(inserted_at)) OVER (PARTITION BY usr, line ORDER BY inserted_at) <= 86400000000, FALSE) AS goes_on
  FROM r
), c AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY usr, line ORDER BY inserted_at) AS number FROM g
), t AS (
  SELECT *, min(inserted_at) OVER (PARTITION BY usr, line, number) AS started_at FROM c
)
SELECT usr AS "user", line, started_at, max(inserted_at) AS ended_at, bool_or(inbound AND inserted_at = started_at) AS started_by_user,
       count(DISTINCT uuid) FILTER (inbound) AS inbound_messages, count(DISTINCT uuid) FILTER (NOT inbound) AS outbound_messages
FROM t GROUP BY usr, line, started_at
