WITH new_ AS (
  SELECT user_id, min(report_date) AS acq FROM subscription_days
  WHERE new_acquisition_ind = 1 AND report_date BETWEEN DATE '2021-03-01' AND DATE '2021-05-31'
  GROUP BY user_id
),
w AS (
  SELECT n.user_id,
    max(CASE WHEN lower(trim(c.source_network)) = 'hearthline' THEN 1 ELSE 0 END) AS net,
    max(CASE WHEN c.user_id IS NOT NULL THEN 1 ELSE 0 END) AS anyv
  FROM new_ n LEFT JOIN content_viewing c
    ON c.user_id = n.user_id AND c.date BETWEEN n.acq AND DATE '2021-05-31' AND c.total_total_minutes > 0
  GROUP BY n.user_id
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
ws AS (SELECT s.segment, w.* FROM w LEFT JOIN seg s ON s.user_id = w.user_id)
SELECT segment, 'network' AS content_set, CAST(sum(net) AS BIGINT) AS users FROM ws GROUP BY segment
UNION ALL SELECT segment, 'titles', CAST(0 AS BIGINT) FROM ws GROUP BY segment
UNION ALL SELECT segment, 'all', CAST(sum(anyv) AS BIGINT) FROM ws GROUP BY segment
