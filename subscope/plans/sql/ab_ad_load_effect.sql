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
cohort AS (
  SELECT user_id FROM (
    SELECT DISTINCT user_id, report_date FROM subscription_days
    WHERE closing_active_ind = 1
      AND (report_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28'
           OR report_date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01'))
  GROUP BY user_id HAVING count(*) = 56
),
vd AS (SELECT DISTINCT * FROM viewing_days),
per_user AS (
  SELECT c.user_id,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28' THEN coalesce(v.ad_minutes, 0) END), 0) / 28.0 AS ad_pre,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28' THEN coalesce(v.content_minutes, 0) END), 0) / 28.0 AS content_pre,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28' THEN coalesce(v.total_minutes, 0) END), 0) / 28.0 AS total_pre,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01' THEN coalesce(v.ad_minutes, 0) END), 0) / 28.0 AS ad_post,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01' THEN coalesce(v.content_minutes, 0) END), 0) / 28.0 AS content_post,
    coalesce(sum(CASE WHEN v.date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01' THEN coalesce(v.total_minutes, 0) END), 0) / 28.0 AS total_post
  FROM cohort c LEFT JOIN vd v ON v.user_id = c.user_id
  GROUP BY c.user_id
),
kept AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-05-31' AND closing_active_ind = 1
),
grouped AS (
  SELECT coalesce(ua.test_group, 'control') AS test_group,
    ad_post - ad_pre AS ad, content_post - content_pre AS content, total_post - total_pre AS total,
    CASE WHEN k.user_id IS NULL THEN 0.0 ELSE 1.0 END::double AS retained
  FROM per_user p LEFT JOIN user_arm ua ON ua.user_id = p.user_id LEFT JOIN kept k ON k.user_id = p.user_id
),
stats AS (
  SELECT test_group, metric, count(*) AS n, avg(value) AS mean, var_samp(value) AS var
  FROM (UNPIVOT grouped ON ad, content, total, retained INTO NAME metric VALUE value)
  GROUP BY ALL
)
SELECT a.test_group, a.metric, a.n AS users, coalesce(c.n, 0) AS control_users,
  a.mean AS arm_mean, c.mean AS control_mean, a.mean - c.mean AS effect,
  sqrt(a.var / a.n + c.var / c.n) AS std_error,
  a.mean - c.mean - 1.96 * sqrt(a.var / a.n + c.var / c.n) AS ci_low,
  a.mean - c.mean + 1.96 * sqrt(a.var / a.n + c.var / c.n) AS ci_high
FROM stats a LEFT JOIN stats c ON c.metric = a.metric AND c.test_group = 'control'
WHERE a.test_group <> 'control'
