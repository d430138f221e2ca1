-- Inbound bigram pairs scoring at least 0.6 and below 1.
WITH m AS (
  SELECT uuid, masked_from_addr, content, inserted_at,
         list_distinct([substring(lower(coalesce(content, '')), i, 2) for i in range(1, length(coalesce(content, '')))]) AS g
  FROM raw_messages WHERE direction = 'inbound'
), p AS (
  SELECT a.uuid AS uuid_1, b.uuid AS uuid_2, a.content AS content_1, b.content AS content_2,
         CASE WHEN len(list_distinct(list_concat(a.g, b.g))) = 0 THEN 0.0
              ELSE CAST(len(list_distinct(list_intersect(a.g, b.g))) AS DOUBLE)
                   / len(list_distinct(list_concat(a.g, b.g))) END AS similarity,
         a.inserted_at AS time_1, b.inserted_at AS time_2
  FROM m a JOIN m b
    ON a.masked_from_addr = b.masked_from_addr
   AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
   AND date_sub('second', a.inserted_at, b.inserted_at) <= 60
)
SELECT * FROM p WHERE similarity >= 0.6 AND similarity < 1
