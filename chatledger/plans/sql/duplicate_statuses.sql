-- Status rows recorded more than once for the same message, status and record time.
SELECT message_uuid, status, inserted_at, count(*) AS cnt
FROM raw_statuses
GROUP BY message_uuid, status, inserted_at
HAVING count(*) > 1
