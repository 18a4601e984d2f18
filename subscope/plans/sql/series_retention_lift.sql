WITH w AS (
  SELECT * FROM content_viewing
  WHERE date BETWEEN DATE '2021-05-01' AND DATE '2021-05-31' AND total_total_minutes > 0
), pop AS (
  SELECT user_id, count(DISTINCT date) AS days,
    user_id IN (SELECT user_id FROM subscription_days WHERE report_date = DATE '2021-06-30' AND closing_active_ind = 1) AS kept
  FROM w
  WHERE user_id IN (SELECT user_id FROM subscription_days WHERE report_date = DATE '2021-05-31' AND closing_active_ind = 1)
  GROUP BY user_id
), scored AS (SELECT *, avg(kept::int) OVER (PARTITION BY days) AS usual FROM pop)
SELECT series_name AS series, count(*) AS viewers, count(CASE WHEN kept THEN 1 END) AS retained,
  avg(kept::int) AS retention, avg(usual) AS expected,
  CASE WHEN avg(usual) > 0 THEN avg(kept::int) / avg(usual) END AS lift
FROM (SELECT DISTINCT user_id, series_name FROM w WHERE series_name <> '') JOIN scored USING (user_id)
GROUP BY 1
