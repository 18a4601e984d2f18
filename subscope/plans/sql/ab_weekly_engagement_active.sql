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
vd AS (SELECT DISTINCT * FROM viewing_days),
uw AS (
  SELECT user_id, end_of_week AS week_end, count(DISTINCT date) AS viewing_days,
    sum(coalesce(total_minutes, 0)) AS minutes
  FROM vd WHERE end_of_week BETWEEN DATE '2021-03-07' AND DATE '2021-05-30'
  GROUP BY user_id, end_of_week
),
aw AS (
  SELECT user_id, week_end FROM (
    SELECT DISTINCT user_id, report_date, CAST(date_trunc('week', report_date) AS DATE) + 6 AS week_end
    FROM subscription_days WHERE closing_active_ind = 1)
  GROUP BY user_id, week_end HAVING count(*) = 7
)
SELECT ua.test_group, uw.week_end, count(DISTINCT uw.user_id) AS users,
  avg(uw.viewing_days) AS mean_viewing_days, median(uw.minutes) AS median_minutes, avg(uw.minutes) AS mean_minutes
FROM uw JOIN aw ON aw.user_id = uw.user_id AND aw.week_end = uw.week_end
JOIN user_arm ua ON ua.user_id = uw.user_id
GROUP BY ua.test_group, uw.week_end
