WITH a1 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-03-28' AND closing_active_ind = 1
),
a2 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-05-31' AND closing_active_ind = 1
)
SELECT count(*) AS users, count(a2.user_id) AS retained
FROM a1 LEFT JOIN a2 ON a2.user_id = a1.user_id
