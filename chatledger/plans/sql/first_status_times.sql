-- Earliest record time per lifecycle status for every status message id.
SELECT message_uuid,
       min(CASE WHEN status = 'sent' THEN inserted_at END) AS sent_time,
       min(CASE WHEN status = 'delivered' THEN inserted_at END) AS delivered_time,
       min(CASE WHEN status = 'read' THEN inserted_at END) AS read_time,
       min(CASE WHEN status = 'deleted' THEN inserted_at END) AS deleted_time
FROM raw_statuses
GROUP BY message_uuid
