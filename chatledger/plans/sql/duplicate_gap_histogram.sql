-- Exact-copy pairs per whole-minute gap.
WITH m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         regexp_split_to_array(lower(coalesce(content, '')), '[^a-zA-Z0-9_]+') AS w
  FROM raw_messages WHERE content IS NOT NULL
), p AS (
  SELECT a.uuid AS uuid_1, b.uuid AS uuid_2, a.content AS content_1, b.content AS content_2,
         CAST(len(list_distinct(list_intersect(a.w, b.w))) AS DOUBLE)
           / len(list_distinct(list_concat(a.w, b.w))) AS similarity,
         a.inserted_at AS time_1, b.inserted_at AS time_2
  FROM m a JOIN m b
    ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
   AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
   AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
)
SELECT date_sub('minute', time_1, time_2) AS gap_minutes, count(*) AS cnt FROM p WHERE similarity = 1 GROUP BY 1 ORDER BY 1
