-- Every message row with is_repeat TRUE when its uuid repeats an earlier message (word score 1, ten minutes).
WITH m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         regexp_split_to_array(lower(content), '[^a-zA-Z0-9_]+') AS w
  FROM raw_messages WHERE content IS NOT NULL
), r AS (
  SELECT DISTINCT b.uuid
  FROM m a JOIN m b
    ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
   AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
   AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
  WHERE len(list_distinct(list_intersect(a.w, b.w))) = len(list_distinct(list_concat(a.w, b.w)))
)
SELECT x.uuid, x.inserted_at, (r.uuid IS NULL) AS is_duplicate, (r.uuid IS NOT NULL) AS is_repeat
FROM raw_messages x LEFT JOIN r ON x.uuid = r.uuid
