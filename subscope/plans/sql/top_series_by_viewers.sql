WITH r AS (
  SELECT DISTINCT * FROM content_viewing
),
ps AS (
  SELECT last_day(date) AS month_end, series_name AS series, count(DISTINCT user_id) AS viewers,
    sum(total_total_minutes) / 60.0 AS hours
  FROM r WHERE total_total_minutes > 0 AND series_name IS NOT NULL AND series_name <> ''
  GROUP BY 1, 2
)
SELECT month_end, CAST(rk AS INTEGER) AS rank, series, viewers, hours FROM (
  SELECT *, row_number() OVER (PARTITION BY month_end ORDER BY viewers DESC, hours DESC, series) AS rk FROM ps)
WHERE rk <= 10
