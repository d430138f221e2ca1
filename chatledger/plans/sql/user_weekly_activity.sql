-- Distinct inbound and outbound message ids per user and week since 2023-07-01.
WITH r AS (
  SELECT strftime(CAST(inserted_at AS DATE), '%Y-%W') AS week,
         CASE WHEN direction = 'inbound' THEN masked_from_addr ELSE masked_addressees END AS "user",
         uuid, direction
  FROM raw_messages
  WHERE CAST(inserted_at AS DATE) >= DATE '2023-07-01' AND direction IN ('inbound', 'outbound')
)
SELECT week, "user",
       count(DISTINCT CASE WHEN direction = 'inbound' THEN uuid END) AS inbound_messages,
       count(DISTINCT CASE WHEN direction = 'outbound' THEN uuid END) AS outbound_messages
FROM r WHERE "user" IS NOT NULL
GROUP BY 1, 2
