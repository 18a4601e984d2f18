WITH armed AS (
  SELECT DISTINCT trim(ecid) AS ecid,
    CASE trim(icc) WHEN '71830412' THEN 'A5' WHEN '71830415' THEN 'A4'
                   WHEN '71830420' THEN 'J4' WHEN '71830433' THEN 'J5' END AS test_group
  FROM ab_assignment WHERE trim(ecid) <> ''
),
user_arm AS (
  SELECT DISTINCT v.user_id, a.test_group
  FROM viewing_days v JOIN armed a ON trim(v.ecid) = a.ecid
  WHERE a.test_group IS NOT NULL
),
a1 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-03-28' AND closing_active_ind = 1
),
a2 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-05-31' AND closing_active_ind = 1
)
SELECT ua.test_group, count(DISTINCT ua.user_id) AS users, count(DISTINCT a2.user_id) AS retained
FROM user_arm ua JOIN a1 ON a1.user_id = ua.user_id
LEFT JOIN a2 ON a2.user_id = ua.user_id
GROUP BY ua.test_group
