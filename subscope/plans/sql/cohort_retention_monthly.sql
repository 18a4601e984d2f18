WITH cohort AS (
  SELECT user_id, last_day(min(report_date)) AS cohort_month_end
  FROM subscription_days WHERE new_acquisition_ind = 1 GROUP BY 1
), months AS (
  SELECT DISTINCT last_day(d::date) AS month_end
  FROM (SELECT unnest(range(min(report_date)::timestamp, max(report_date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d, max(report_date) AS latest
        FROM subscription_days)
  WHERE last_day(d::date) <= latest
), active AS (
  SELECT DISTINCT user_id, report_date AS month_end FROM subscription_days
  WHERE closing_active_ind = 1 AND report_date = last_day(report_date)
), watched AS (
  SELECT DISTINCT user_id, last_day(date) AS month_end FROM viewing_days WHERE content_minutes > 0
)
SELECT c.cohort_month_end, m.month_end,
  date_diff('month', c.cohort_month_end, m.month_end)::int AS months_since,
  count(*) AS cohort_users, count(a.user_id) AS retained,
  count(CASE WHEN a.user_id IS NOT NULL THEN w.user_id END) AS watching,
  count(a.user_id) / count(*) AS retention
FROM cohort c JOIN months m ON m.month_end >= c.cohort_month_end
LEFT JOIN active a ON a.user_id = c.user_id AND a.month_end = m.month_end
LEFT JOIN watched w ON w.user_id = c.user_id AND w.month_end = m.month_end
GROUP BY 1, 2, 3
