WITH pop AS (
  SELECT last_day(report_date) AS month_end, user_id,
    datediff('day', min(report_date), max(report_date)) + 1 AS capable
  FROM subscription_days WHERE closing_active_ind = 1 GROUP BY 1, 2
),
v AS (
  SELECT user_id, last_day(date) AS month_end, count(DISTINCT date) AS vd
  FROM viewing_days WHERE total_minutes > 0 GROUP BY 1, 2
)
SELECT p.month_end, p.user_id, CAST(p.capable AS INTEGER) AS capable_days,
  CAST(coalesce(v.vd, 0) AS BIGINT) AS viewing_days, coalesce(v.vd, 0) / p.capable AS ratio
FROM pop p LEFT JOIN v ON v.user_id = p.user_id AND v.month_end = p.month_end
