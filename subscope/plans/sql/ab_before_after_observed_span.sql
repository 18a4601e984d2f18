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
grp AS (
  SELECT ua.test_group, c.user_id FROM cohort c JOIN user_arm ua ON ua.user_id = c.user_id
  UNION ALL
  SELECT 'control', c.user_id FROM cohort c WHERE c.user_id NOT IN (SELECT user_id FROM user_arm)
),
pre AS (
  SELECT user_id,
    sum(coalesce(ad_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS ad,
    sum(coalesce(content_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS content,
    sum(coalesce(total_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS total
  FROM vd WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28'
  GROUP BY user_id
),
post AS (
  SELECT user_id,
    sum(coalesce(ad_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS ad,
    sum(coalesce(content_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS content,
    sum(coalesce(total_minutes, 0)) / (1 + datediff('day', min(date), max(date))) AS total
  FROM vd WHERE date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01'
  GROUP BY user_id
),
s_pre AS (
  SELECT g.test_group, count(DISTINCT g.user_id) AS users_pre, median(p.ad) AS median_ad_pre,
    median(p.content) AS median_content_pre, median(p.total) AS median_total_pre
  FROM grp g JOIN pre p ON p.user_id = g.user_id GROUP BY g.test_group
),
s_post AS (
  SELECT g.test_group, count(DISTINCT g.user_id) AS users_post, median(p.ad) AS median_ad_post,
    median(p.content) AS median_content_post, median(p.total) AS median_total_post
  FROM grp g JOIN post p ON p.user_id = g.user_id GROUP BY g.test_group
),
names AS (SELECT DISTINCT test_group FROM grp)
SELECT n.test_group, coalesce(s_pre.users_pre, 0) AS users_pre, coalesce(s_post.users_post, 0) AS users_post,
  median_ad_pre, median_content_pre, median_total_pre, median_ad_post, median_content_post, median_total_post
FROM names n LEFT JOIN s_pre ON s_pre.test_group = n.test_group LEFT JOIN s_post ON s_post.test_group = n.test_group
