WITH written AS (
    SELECT masked_from_addr AS usr, CAST(date_trunc('week', inserted_at) AS DATE) AS week
    FROM raw_messages WHERE direction = 'inbound' AND masked_from_addr IS NOT NULL
), firsts AS (SELECT usr, min(week) AS cohort_week FROM written GROUP BY usr),
sizes AS (SELECT cohort_week, count(*) AS cohort_users FROM firsts GROUP BY cohort_week),
weeks AS (SELECT CAST(unnest(generate_series((SELECT min(week) FROM written), (SELECT max(week) FROM written), INTERVAL 7 DAY)) AS DATE) AS week),
active AS (SELECT cohort_week, week, count(DISTINCT usr) AS n FROM written JOIN firsts USING (usr) GROUP BY ALL)
SELECT cohort_week, CAST(date_diff('day', cohort_week, weeks.week) // 7 AS BIGINT) AS weeks_after, cohort_users, coalesce(n, 0) AS active_users
FROM sizes JOIN weeks ON weeks.week >= cohort_week LEFT JOIN active USING (cohort_week, week)
