-- Arrival rank of each status row within its message (ties share a rank).
SELECT message_uuid, status, inserted_at,
       CAST(rank() OVER (PARTITION BY message_uuid ORDER BY inserted_at NULLS FIRST) AS BIGINT) AS rank
FROM raw_statuses
