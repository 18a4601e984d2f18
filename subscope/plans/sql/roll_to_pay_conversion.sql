WITH m AS (
  SELECT user_id, subscription_id, last_day(report_date) AS m, max(free_trial_eligible_subs_ind) AS e,
    max(free_trial_converted_subs_ind) AS c
  FROM subscription_days GROUP BY 1, 2, 3
),
el AS (SELECT user_id, subscription_id, min(m) AS elig FROM m WHERE e = 1 GROUP BY 1, 2),
cv AS (
  SELECT el.user_id, el.subscription_id, el.elig, min(CASE WHEN m.c = 1 AND m.m >= el.elig THEN m.m END) AS conv
  FROM el JOIN m ON m.user_id = el.user_id AND m.subscription_id = el.subscription_id GROUP BY 1, 2, 3
),
lastd AS (SELECT last_day(report_date) AS me, max(report_date) AS ld FROM subscription_days GROUP BY 1),
act AS (SELECT DISTINCT user_id, report_date FROM subscription_days WHERE closing_active_ind = 1),
r AS (
  SELECT cv.elig AS elig_month_end, cv.user_id,
    (year(cv.conv) * 12 + month(cv.conv)) - (year(cv.elig) * 12 + month(cv.elig)) AS mtp,
    bool_and(cv.conv IS NULL) OVER (PARTITION BY cv.user_id, cv.elig) AND act.user_id IS NOT NULL AS grace
  FROM cv JOIN lastd ON lastd.me = cv.elig
  LEFT JOIN act ON act.user_id = cv.user_id AND act.report_date = lastd.ld
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
rs AS (SELECT s.segment, r.* FROM r LEFT JOIN seg s ON s.user_id = r.user_id),
o AS (
  SELECT elig_month_end, segment, count(DISTINCT user_id) AS eligible,
  count(DISTINCT CASE WHEN mtp = 0 THEN user_id END) AS conv_0,
  count(DISTINCT CASE WHEN mtp = 1 THEN user_id END) AS conv_1,
  count(DISTINCT CASE WHEN mtp = 2 THEN user_id END) AS conv_2,
  count(DISTINCT CASE WHEN grace THEN user_id END) AS grace FROM rs GROUP BY 1, 2
  UNION ALL
  SELECT elig_month_end, 'TOTAL', count(DISTINCT user_id) AS eligible,
  count(DISTINCT CASE WHEN mtp = 0 THEN user_id END) AS conv_0,
  count(DISTINCT CASE WHEN mtp = 1 THEN user_id END) AS conv_1,
  count(DISTINCT CASE WHEN mtp = 2 THEN user_id END) AS conv_2,
  count(DISTINCT CASE WHEN grace THEN user_id END) AS grace FROM rs GROUP BY 1
)
SELECT *, conv_0 / eligible AS rate_0, conv_1 / eligible AS rate_1, conv_2 / eligible AS rate_2 FROM o
