WITH m AS (
    SELECT uuid, inserted_at, coalesce(direction IN ('inbound', 'outbound'), false) AS valid, row_number() OVER (PARTITION BY r) AS n FROM raw_messages r
), s AS (
    SELECT message_uuid, inserted_at, coalesce(status IN ('sent', 'delivered', 'read', 'failed', 'deleted'), false) AS valid,
           message_uuid IN (SELECT uuid FROM raw_messages) AS known,
           row_number() OVER (PARTITION BY message_uuid, status, inserted_at ORDER BY timestamp DESC NULLS LAST) AS n
    FROM raw_statuses
)
SELECT 'raw_messages' AS table_name, uuid AS id, inserted_at, CASE WHEN valid THEN 'repeated row' ELSE 'invalid direction' END AS reason FROM m WHERE NOT valid OR n > 1
UNION ALL
SELECT 'raw_statuses', message_uuid, inserted_at, CASE WHEN NOT valid THEN 'invalid status' WHEN NOT known THEN 'unknown message' ELSE 'repeated status' END
FROM s WHERE NOT valid OR NOT known OR n > 1
