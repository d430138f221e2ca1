-- Weekly distinct ids, how many repeat an earlier message within ten minutes, and the share.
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
), r AS (SELECT DISTINCT uuid_2 AS uuid FROM p WHERE similarity = 1)
SELECT strftime(CAST(x.inserted_at AS DATE), '%Y-%W') AS week,
       count(DISTINCT x.uuid) AS messages,
       count(DISTINCT CASE WHEN r.uuid IS NOT NULL THEN x.uuid END) AS repeats,
       CAST(count(DISTINCT CASE WHEN r.uuid IS NOT NULL THEN x.uuid END) AS DOUBLE) / count(DISTINCT x.uuid) AS repeat_share
FROM raw_messages x LEFT JOIN r ON x.uuid = r.uuid
GROUP BY 1
