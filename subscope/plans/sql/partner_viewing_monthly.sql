WITH grants AS (
  SELECT DISTINCT user_id, capability_name AS plan,
    CAST(timezone('America/New_York', timezone('UTC', active_from)) AS DATE) AS s,
    coalesce(CAST(timezone('America/New_York', timezone('UTC', active_to)) AS DATE), DATE '9999-12-31') AS e
  FROM capability_grants
  WHERE capability_name LIKE 'Partner%' AND (active_to IS NULL OR active_to >= active_from)
), months AS (
  SELECT last_day(m::date) AS month_end, m::date AS first_day
  FROM (SELECT unnest(range(TIMESTAMP '2021-01-01', TIMESTAMP '2021-08-01', INTERVAL 1 MONTH)) AS m)
), held AS (
  SELECT month_end, plan, count(DISTINCT user_id) AS holders
  FROM months JOIN grants ON s <= month_end AND e >= first_day GROUP BY ALL
), counted AS (
  SELECT last_day(v.date) AS month_end, plan, v.user_id, content_minutes
  FROM (SELECT DISTINCT * FROM viewing_days) v
  JOIN (SELECT DISTINCT plan FROM grants) p ON true
  WHERE v.date BETWEEN DATE '2021-01-01' AND DATE '2021-07-31' AND EXISTS (
    SELECT 1 FROM grants g WHERE g.user_id = v.user_id AND g.plan = p.plan AND v.date BETWEEN g.s AND g.e)
), watched AS (
  SELECT month_end, plan, count(DISTINCT CASE WHEN content_minutes > 0 THEN user_id END) AS viewers,
    sum(content_minutes) / 60 AS hours
  FROM counted GROUP BY ALL
)
SELECT month_end, plan, holders, coalesce(viewers, 0) AS viewers, coalesce(hours, 0) AS hours
FROM held LEFT JOIN watched USING (month_end, plan)
