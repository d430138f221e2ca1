-- Weekly total users (inbound senders and outbound recipients) and active users (inbound senders) since 2023-07-01.
SELECT strftime(CAST(inserted_at AS DATE), '%Y-%W') AS week,
       count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_from_addr
                           WHEN direction = 'outbound' THEN masked_addressees END) AS total_users,
       count(DISTINCT CASE WHEN direction = 'inbound' THEN masked_from_addr END) AS active_users
FROM raw_messages
WHERE CAST(inserted_at AS DATE) >= DATE '2023-07-01'
GROUP BY 1
ORDER BY 1
