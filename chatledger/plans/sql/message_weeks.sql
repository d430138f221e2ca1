-- Week label and key of each distinct message date.
SELECT DISTINCT CAST(inserted_at AS DATE) AS day,
       strftime(CAST(inserted_at AS DATE), '%Y-%W') AS week,
       CAST(strftime(CAST(inserted_at AS DATE), '%Y%W') AS BIGINT) AS week_key
FROM raw_messages
