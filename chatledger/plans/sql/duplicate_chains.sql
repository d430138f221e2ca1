-- Connected components of the exact-copy pair graph, labelled by their smallest uuid.
WITH RECURSIVE m AS (
  SELECT uuid, masked_from_addr, masked_addressees, content, inserted_at,
         regexp_split_to_array(lower(content), '[^a-zA-Z0-9_]+') AS w
  FROM raw_messages WHERE content IS NOT NULL
), e AS (
  SELECT a.uuid AS a, b.uuid AS b
  FROM m a JOIN m b
    ON a.masked_from_addr = b.masked_from_addr AND a.masked_addressees = b.masked_addressees
   AND a.uuid <> b.uuid AND a.inserted_at < b.inserted_at
   AND date_sub('second', a.inserted_at, b.inserted_at) <= 600
  WHERE len(list_distinct(list_intersect(a.w, b.w))) = len(list_distinct(list_concat(a.w, b.w)))
), und AS (
  SELECT a, b FROM e UNION SELECT b, a FROM e
), reach(node, other) AS (
  SELECT a, b FROM und
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON r.other = u.a
), comp AS (
  SELECT node, least(node, min(other)) AS chain_id FROM reach GROUP BY node
), stats AS (
  SELECT c.chain_id, count(DISTINCT c.node) AS chain_size,
         min(x.inserted_at) AS first_at, max(x.inserted_at) AS last_at
  FROM comp c LEFT JOIN raw_messages x ON x.uuid = c.node
  GROUP BY c.chain_id
)
SELECT c.node AS uuid, c.chain_id, s.chain_size, s.first_at, s.last_at
FROM comp c JOIN stats s ON c.chain_id = s.chain_id
