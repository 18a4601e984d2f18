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
acq AS (
  SELECT user_id, min(report_date) AS first_acq FROM subscription_days
  WHERE new_acquisition_ind = 1 GROUP BY user_id
),
labelled AS (
  SELECT p.user_id, CASE WHEN p.total_pre < 10 THEN '<10' WHEN p.total_pre <= 30 THEN '10-30' WHEN p.total_pre <= 60 THEN '30-60'
              WHEN p.total_pre <= 100 THEN '60-100' ELSE '100+' END AS bucket,
    CASE WHEN p.user_id IN (SELECT user_id FROM user_arm WHERE test_group = 'A5') THEN 'A5'
         ELSE CASE WHEN strftime(acq.first_acq, '%Y-%m') = '2021-01' THEN 'jan_cohort'
       WHEN strftime(acq.first_acq, '%Y-%m') = '2021-02' THEN 'feb_cohort'
       ELSE 'everyone_else' END END AS label
  FROM per_user p LEFT JOIN acq ON acq.user_id = p.user_id
),
post AS (
  SELECT user_id, count(DISTINCT date) AS days, sum(coalesce(total_minutes, 0)) AS minutes
  FROM vd WHERE date BETWEEN DATE '2021-04-04' AND DATE '2021-05-01' GROUP BY user_id
)
SELECT l.label, l.bucket, count(*) AS users,
  avg(coalesce(post.days, 0)) AS mean_viewing_days,
  avg(CASE WHEN post.days > 0 THEN post.minutes / post.days END) AS mean_minutes_per_viewing_day
FROM labelled l LEFT JOIN post ON post.user_id = l.user_id
GROUP BY l.label, l.bucket
