WITH pu AS (
  SELECT DISTINCT
    CAST(date_trunc('week', CAST(TRY_CAST(replace(timestamp, 'Z', '') AS TIMESTAMP) AS DATE)) AS DATE) + 6 AS week_end,
    lower(trim(session.platform)) AS platform,
    session.userId AS user_id
  FROM app_events
  WHERE regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
),
vw AS (
  SELECT DISTINCT CAST(date_trunc('week', date) AS DATE) + 6 AS week_end, user_id
  FROM viewing_days WHERE total_minutes > 0
)
SELECT pu.week_end, pu.platform, count(*) AS app_users, count(vw.user_id) AS viewers
FROM pu LEFT JOIN vw ON pu.week_end = vw.week_end AND pu.user_id = vw.user_id
WHERE pu.week_end IS NOT NULL AND pu.platform IS NOT NULL AND pu.user_id IS NOT NULL
GROUP BY 1, 2
