-- Row and column counts of the two raw tables.
SELECT 'raw_messages' AS table_name, (SELECT count(*) FROM raw_messages) AS n_rows,
       (SELECT count(*) FROM (DESCRIBE raw_messages)) AS n_columns
UNION ALL
SELECT 'raw_statuses', (SELECT count(*) FROM raw_statuses),
       (SELECT count(*) FROM (DESCRIBE raw_statuses))
