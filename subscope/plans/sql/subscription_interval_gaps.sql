WITH sp AS (
  SELECT subscription_id, user_id, min(report_date) AS first_day, max(report_date) AS last_day
  FROM subscription_days GROUP BY 1, 2
),
g AS (
  SELECT *, datediff('day', lag(last_day) OVER (PARTITION BY user_id ORDER BY first_day, subscription_id), first_day) - 1 AS gap
  FROM sp
)
SELECT subscription_id, user_id, first_day, last_day, CAST(gap AS INTEGER) AS gap_days, gap > 0 AS reinstated FROM g
