-- Status rows ranked first within their message whose status is delivered.
SELECT * FROM (
  SELECT message_uuid, status, inserted_at,
         CAST(rank() OVER (PARTITION BY message_uuid ORDER BY inserted_at NULLS FIRST) AS BIGINT) AS rank
  FROM raw_statuses
) WHERE status = 'delivered' AND rank = 1
