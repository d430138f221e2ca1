-- Ids occurring in more than one message row, with the number of distinct row versions.
WITH versions AS (
  SELECT DISTINCT * FROM raw_messages
), n AS (
  SELECT uuid, count(*) AS n_rows FROM raw_messages GROUP BY uuid HAVING count(*) > 1
)
SELECT n.uuid, n.n_rows, (SELECT count(*) FROM versions v WHERE v.uuid = n.uuid) AS n_versions
FROM n
