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
exposed AS (
  SELECT DISTINCT a.ecid, a.test_group
  FROM armed a JOIN content_viewing c ON trim(c.ecid) = a.ecid
  WHERE a.test_group IS NOT NULL
    AND c.date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28'
    AND c.total_ad_minutes >= CASE WHEN a.test_group IN ('A5', 'J5') THEN 5 ELSE 4 END
),
exposed_arm AS (
  SELECT DISTINCT v.user_id, e.test_group
  FROM viewing_days v JOIN exposed e ON trim(v.ecid) = e.ecid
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
rows_ AS (
  SELECT ua.test_group, p.user_id, p.total_pre, p.total_post
  FROM per_user p JOIN exposed_arm ua ON ua.user_id = p.user_id
),
labelled AS (
  SELECT test_group, 'bucket' AS breakdown, CASE WHEN total_pre < 10 THEN '<10' WHEN total_pre <= 30 THEN '10-30' WHEN total_pre <= 60 THEN '30-60'
              WHEN total_pre <= 100 THEN '60-100' ELSE '100+' END AS label, user_id, total_post FROM rows_
  UNION ALL
  SELECT test_group, 'quartile', CAST(ntile(4) OVER (PARTITION BY test_group ORDER BY total_pre, user_id) AS VARCHAR),
    user_id, total_post FROM rows_
)
SELECT test_group, breakdown, label, count(DISTINCT user_id) AS users,
  median(total_post) AS median_post, avg(total_post) AS mean_post
FROM labelled GROUP BY test_group, breakdown, label
