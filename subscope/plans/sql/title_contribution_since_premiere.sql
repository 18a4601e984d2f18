WITH cat AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY batch_date DESC) AS rn FROM title_catalog)
  WHERE rn = 1
),
a AS (SELECT DISTINCT * FROM sub_attribution),
j AS (
  SELECT a.user_id, a.date, a.new_subscriber_share, cat.series_name, cat.premiere_date
  FROM a JOIN cat ON a.video_digital_id = cat.video_id
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
js AS (SELECT s.segment, j.* FROM j LEFT JOIN seg s ON s.user_id = j.user_id),
contrib AS (
  SELECT segment, series_name, premiere_date,
    sum(CASE WHEN date >= DATE '2021-01-03' THEN new_subscriber_share END) AS contribution
  FROM js WHERE premiere_date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.segment, c.series_name, c.premiere_date, c.contribution,
  (SELECT count(DISTINCT x.user_id) FROM js x
   WHERE x.segment IS NOT DISTINCT FROM c.segment AND x.date >= c.premiere_date) AS new_subs_since_premiere
FROM contrib c
