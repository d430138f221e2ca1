-- Ten-minute pairs with both the word score and the character-bigram score.
WITH m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         regexp_split_to_array(lower(content), '[^a-zA-Z0-9_]+') AS w,
         list_distinct([substring(lower(content), i, 2) for i in range(1, length(content))]) AS g
  FROM raw_messages WHERE content IS NOT NULL
)
SELECT a.uuid AS uuid_1, b.uuid AS uuid_2, a.content AS content_1, b.content AS content_2,
       CAST(len(list_distinct(list_intersect(a.w, b.w))) AS DOUBLE)
         / len(list_distinct(list_concat(a.w, b.w))) AS word_similarity,
       CASE WHEN len(list_distinct(list_concat(a.g, b.g))) = 0 THEN 0.0
            ELSE CAST(len(list_distinct(list_intersect(a.g, b.g))) AS DOUBLE)
                 / len(list_distinct(list_concat(a.g, b.g))) END AS bigram_similarity,
       a.inserted_at AS time_1, b.inserted_at AS time_2
FROM m a JOIN m b
  ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
 AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
 AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
