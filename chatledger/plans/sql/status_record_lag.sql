-- Status rows per status and log2-second bucket of the delay from event time to record time.
WITH l AS (
  SELECT status, CAST(epoch_us(inserted_at) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS lag
  FROM raw_statuses WHERE "timestamp" IS NOT NULL
)
SELECT status,
       CAST(CASE WHEN lag < 0 THEN -1 WHEN lag < 1 THEN 0 ELSE floor(log2(lag)) + 1 END AS BIGINT) AS lag_bucket,
       count(*) AS "rows", max(lag) AS max_lag_seconds
FROM l
GROUP BY 1, 2
