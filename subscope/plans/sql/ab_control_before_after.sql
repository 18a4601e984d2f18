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
)
SELECT 'control' AS test_group, count(DISTINCT p.user_id) AS users,
  median(ad_pre) AS median_ad_pre, avg(ad_pre) AS mean_ad_pre,
  median(content_pre) AS median_content_pre, avg(content_pre) AS mean_content_pre,
  median(total_pre) AS median_total_pre, avg(total_pre) AS mean_total_pre,
  median(ad_post) AS median_ad_post, avg(ad_post) AS mean_ad_post,
  median(content_post) AS median_content_post, avg(content_post) AS mean_content_post,
  median(total_post) AS median_total_post, avg(total_post) AS mean_total_post
FROM per_user p WHERE p.user_id NOT IN (SELECT user_id FROM user_arm)
