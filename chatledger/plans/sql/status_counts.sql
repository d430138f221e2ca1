-- Rows per exact status value, NULL included.
SELECT status, count(*) AS cnt FROM raw_statuses GROUP BY status
