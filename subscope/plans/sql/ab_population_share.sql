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
acq AS (
  SELECT user_id, min(report_date) AS first_acq FROM subscription_days
  WHERE new_acquisition_ind = 1 GROUP BY user_id
),
armed_users AS (
  SELECT DISTINCT ua.user_id, ua.test_group AS label FROM user_arm ua JOIN a1 ON a1.user_id = ua.user_id
),
rest AS (
  SELECT a1.user_id, CASE WHEN strftime(acq.first_acq, '%Y-%m') = '2021-01' THEN 'jan_cohort'
       WHEN strftime(acq.first_acq, '%Y-%m') = '2021-02' THEN 'feb_cohort'
       ELSE 'everyone_else' END AS label
  FROM a1 LEFT JOIN acq ON acq.user_id = a1.user_id
  WHERE a1.user_id NOT IN (SELECT user_id FROM armed_users)
)
SELECT label, count(*) AS users
FROM (SELECT user_id, label FROM armed_users UNION ALL SELECT user_id, label FROM rest)
GROUP BY label
