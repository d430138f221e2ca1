-- Weekly users plus the activation rate, active over total users.
WITH w AS (
  SELECT strftime(CAST(inserted_at AS DATE), '%Y-%W') AS week,
         count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_from_addr
                             WHEN direction = 'outbound' THEN masked_addressees END) AS total_users,
         count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_from_addr END) AS active_users
  FROM raw_messages
  WHERE CAST(inserted_at AS DATE) >= DATE '2023-07-01'
  GROUP BY 1
)
SELECT week, total_users, active_users,
       CAST(active_users AS DOUBLE) / NULLIF(total_users, 0) AS activation_rate
FROM w
