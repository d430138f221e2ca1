-- Users with messages to a bot line that has not written to them since.
WITH r AS (
  SELECT DISTINCT CASE direction WHEN 'inbound' THEN masked_from_addr ELSE masked_addressees END AS usr,
         CASE direction WHEN 'inbound' THEN masked_addressees ELSE masked_from_addr END AS line,
         direction = 'inbound' AS inbound, uuid, inserted_at
  FROM raw_messages
  WHERE direction IN ('inbound', 'outbound') AND masked_from_addr IS NOT NULL AND masked_addressees IS NOT NULL
), a AS (
  SELECT usr, line, max(inserted_at) AS answered_at FROM r WHERE NOT inbound GROUP BY usr, line
)
SELECT usr AS "user", line, min(inserted_at) AS waiting_since, count(DISTINCT uuid) AS waiting_messages
FROM r LEFT JOIN a USING (usr, line)
WHERE inbound AND (answered_at IS NULL OR inserted_at >= answered_at)
GROUP BY usr, line
