-- Rows per exact direction value, NULL included.
SELECT direction, count(*) AS cnt FROM raw_messages GROUP BY direction
