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
a1 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-03-28' AND closing_active_ind = 1
),
a2 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-05-31' AND closing_active_ind = 1
),
cohort AS (
  SELECT user_id FROM (
    SELECT DISTINCT user_id, report_date FROM subscription_days
    WHERE closing_active_ind = 1 AND report_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28')
  GROUP BY user_id HAVING count(*) = 28
),
vd AS (SELECT DISTINCT * FROM viewing_days),
mins AS (
  SELECT c.user_id, coalesce(sum(coalesce(v.total_minutes, 0)), 0) / 28.0 AS mpd
  FROM cohort c LEFT JOIN vd v
    ON v.user_id = c.user_id AND v.date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28'
  GROUP BY c.user_id
),
b AS (SELECT user_id, CASE WHEN mpd < 10 THEN '<10' WHEN mpd <= 30 THEN '10-30' WHEN mpd <= 60 THEN '30-60'
              WHEN mpd <= 100 THEN '60-100' ELSE '100+' END AS bucket FROM mins)
SELECT ua.test_group, b.bucket, count(DISTINCT a1.user_id) AS active_t1, count(DISTINCT a2.user_id) AS active_t2
FROM b JOIN exposed_arm ua ON ua.user_id = b.user_id
JOIN a1 ON a1.user_id = b.user_id
LEFT JOIN a2 ON a2.user_id = b.user_id
GROUP BY ua.test_group, b.bucket
