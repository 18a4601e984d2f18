WITH errors AS (
  SELECT DISTINCT uuid, payload.code AS code, lower(trim(session.platform)) AS platform,
    session.userId AS user_id, received_timestamp::date = DATE '2021-05-01' AS recent
  FROM app_events
  WHERE type = 'error' AND received_timestamp >= TIMESTAMP '2021-04-03' AND received_timestamp < TIMESTAMP '2021-05-02'
)
SELECT code, platform, count(CASE WHEN recent THEN 1 END) AS errors,
  count(DISTINCT CASE WHEN recent THEN user_id END) AS users,
  count(CASE WHEN NOT recent THEN 1 END) / 28 AS baseline_daily,
  CASE WHEN count(CASE WHEN NOT recent THEN 1 END) > 0
    THEN count(CASE WHEN recent THEN 1 END) / (count(CASE WHEN NOT recent THEN 1 END) / 28) END AS ratio
FROM errors GROUP BY 1, 2
