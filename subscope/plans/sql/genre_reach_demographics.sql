WITH pop AS (
  SELECT last_day(report_date) AS month_end, user_id,
    datediff('day', min(report_date), max(report_date)) + 1 AS capable
  FROM subscription_days WHERE closing_active_ind = 1 GROUP BY 1, 2
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
ps AS (SELECT p.month_end, p.user_id, s.segment FROM pop p LEFT JOIN seg s ON s.user_id = p.user_id),
popc AS (SELECT month_end, segment, count(DISTINCT user_id) AS population FROM ps GROUP BY 1, 2),
cv AS (SELECT DISTINCT * FROM content_viewing),
u AS (
  SELECT user_id, last_day(date) AS month_end, lower(trim(primary_genre)) AS genre, sum(total_total_minutes) AS minutes
  FROM cv WHERE total_total_minutes > 0 AND primary_genre IS NOT NULL AND trim(primary_genre) <> ''
  GROUP BY ALL
),
v AS (
  SELECT ps.month_end, ps.segment, u.genre, u.user_id, u.minutes
  FROM u JOIN ps ON ps.user_id = u.user_id AND ps.month_end = u.month_end
),
b AS (SELECT month_end, segment, genre, count(*) AS viewers, sum(minutes) / 60.0 AS hours FROM v GROUP BY ALL),
d AS (SELECT DISTINCT user_id, age, female FROM viewer_profiles),
f AS (
  SELECT v.month_end, v.segment, v.genre,
    count(DISTINCT CASE WHEN d.age IS NOT NULL THEN v.user_id END) AS matched,
    median(CAST(d.age AS DOUBLE)) AS median_age, avg(CAST(d.age AS DOUBLE)) AS mean_age,
    avg(CAST(d.female AS DOUBLE)) AS pct_female
  FROM v LEFT JOIN d ON d.user_id = v.user_id GROUP BY ALL
)
SELECT b.month_end, b.segment, b.genre, b.viewers, b.viewers / popc.population AS reach,
  b.hours, f.matched, f.median_age, f.mean_age, f.pct_female
FROM b JOIN popc ON popc.month_end = b.month_end AND popc.segment IS NOT DISTINCT FROM b.segment
JOIN f ON f.month_end = b.month_end AND f.segment IS NOT DISTINCT FROM b.segment AND f.genre = b.genre
