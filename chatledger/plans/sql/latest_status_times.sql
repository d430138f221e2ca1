-- Latest event time per known status for every status message id.
SELECT message_uuid,
       max(CASE WHEN status = 'sent' THEN "timestamp" END) AS sent_at,
       max(CASE WHEN status = 'delivered' THEN "timestamp" END) AS delivered_at,
       max(CASE WHEN status = 'read' THEN "timestamp" END) AS read_at,
       max(CASE WHEN status = 'failed' THEN "timestamp" END) AS failed_at,
       max(CASE WHEN status = 'deleted' THEN "timestamp" END) AS deleted_at
FROM raw_statuses
GROUP BY message_uuid
