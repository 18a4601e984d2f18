WITH vd AS (SELECT DISTINCT * FROM viewing_days),
r AS (
  SELECT user_id, date, last_day(date) AS month_end,
    coalesce(total_minutes, coalesce(ad_minutes, 0) + coalesce(content_minutes, 0)) AS m
  FROM vd
),
usage_ AS (
  SELECT month_end, user_id, sum(m) AS minutes, count(DISTINCT CASE WHEN m > 0 THEN date END) AS viewing_days
  FROM r GROUP BY 1, 2
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles)
SELECT u.month_end, u.user_id, s.segment, u.minutes, u.minutes / 60.0 AS hours, u.viewing_days
FROM usage_ u LEFT JOIN seg s ON s.user_id = u.user_id
