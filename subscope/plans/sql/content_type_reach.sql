WITH pop AS (
  SELECT last_day(report_date) AS month_end, user_id,
    datediff('day', min(report_date), max(report_date)) + 1 AS capable
  FROM subscription_days WHERE closing_active_ind = 1 GROUP BY 1, 2
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
ps AS (
  SELECT p.month_end, p.user_id, s.segment FROM pop p LEFT JOIN seg s ON s.user_id = p.user_id
  UNION ALL SELECT month_end, user_id, 'TOTAL' FROM pop
),
popc AS (SELECT month_end, segment, count(DISTINCT user_id) AS population FROM ps GROUP BY 1, 2),
cv AS (SELECT DISTINCT * FROM content_viewing),
u AS (
  SELECT user_id, last_day(date) AS month_end, 'library' AS content_type, sum(total_total_minutes) AS minutes
  FROM cv WHERE total_total_minutes > 0 GROUP BY 1, 2, 3
)
SELECT ps.month_end, ps.segment, u.content_type, count(*) AS viewers, count(*) / popc.population AS reach,
  sum(u.minutes) / 60.0 AS hours
FROM u JOIN ps ON ps.user_id = u.user_id AND ps.month_end = u.month_end
JOIN popc ON popc.month_end = ps.month_end AND popc.segment IS NOT DISTINCT FROM ps.segment
GROUP BY ps.month_end, ps.segment, u.content_type, popc.population
