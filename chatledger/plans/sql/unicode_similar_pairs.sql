-- Ten-minute pairs scored by Jaccard over words of any script (empty pieces dropped).
WITH m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         list_filter(regexp_split_to_array(lower(content), '[^\p{L}\p{M}\p{N}_]+'), lambda x: x <> '') AS w
  FROM raw_messages WHERE content IS NOT NULL
)
SELECT a.uuid AS uuid_1, b.uuid AS uuid_2, a.content AS content_1, b.content AS content_2,
       CASE WHEN len(list_distinct(list_concat(a.w, b.w))) = 0 THEN 0.0
            ELSE CAST(len(list_distinct(list_intersect(a.w, b.w))) AS DOUBLE)
                 / len(list_distinct(list_concat(a.w, b.w))) END AS similarity,
       a.inserted_at AS time_1, b.inserted_at AS time_2
FROM m a JOIN m b
  ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
 AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
 AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
