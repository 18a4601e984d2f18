WITH fa AS (
  SELECT user_id, min(report_date) AS acq_day FROM subscription_days
  WHERE new_acquisition_ind = 1 AND strftime(report_date, '%Y-%m') = '2021-02' GROUP BY user_id
),
t AS (SELECT DISTINCT user_id FROM subscription_days WHERE report_date = DATE '2021-03-31' AND closing_active_ind = 1),
l AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = (SELECT max(report_date) FROM subscription_days) AND closing_active_ind = 1
),
u AS (
  SELECT user_id, sum(coalesce(total_minutes, 0)) AS usage, max(CASE WHEN ad_minutes > 0 THEN 1 ELSE 0 END) AS ad
  FROM viewing_days WHERE date >= DATE '2021-03-01' GROUP BY user_id
),
el AS (
  SELECT fa.user_id, CAST(date_trunc('week', fa.acq_day) AS DATE) + 6 AS acq_week, u.usage
  FROM fa JOIN t ON t.user_id = fa.user_id JOIN l ON l.user_id = fa.user_id JOIN u ON u.user_id = fa.user_id
  WHERE u.ad = 1
),
d AS (SELECT *, ntile(10) OVER (PARTITION BY acq_week ORDER BY usage DESC, user_id) AS decile FROM el),
r AS (SELECT *, row_number() OVER (PARTITION BY acq_week, decile ORDER BY md5('s2' || user_id), user_id) AS rk FROM d),
ch AS (
  SELECT user_id, acq_week, decile, CASE WHEN rk <= 500 THEN 'arm1' ELSE 'arm2' END AS arm
  FROM r WHERE rk <= 1000
),
split AS (
  SELECT DISTINCT ch.user_id, ch.acq_week, CAST(ch.decile AS INTEGER) AS decile, ch.arm, v.ecid
  FROM ch JOIN viewing_days v ON v.user_id = ch.user_id WHERE v.ecid IS NOT NULL
),
shared AS (
  SELECT ecid FROM (SELECT DISTINCT ecid, user_id FROM viewing_days WHERE ecid IS NOT NULL)
  GROUP BY ecid HAVING count(*) > 1
),
f AS (SELECT s.*, s.ecid IN (SELECT ecid FROM shared) AS sh FROM split s)
SELECT decile, arm, CAST(sum(CASE WHEN NOT sh THEN 1 ELSE 0 END) AS BIGINT) AS kept_rows,
  count(DISTINCT CASE WHEN sh THEN ecid END) AS removed_devices,
  count(DISTINCT CASE WHEN NOT sh THEN user_id END) AS kept_users
FROM f GROUP BY decile, arm
