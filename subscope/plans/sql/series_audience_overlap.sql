WITH seen AS (
  SELECT DISTINCT user_id, series_name FROM content_viewing
  WHERE total_total_minutes > 0 AND series_name <> ''
), viewers AS (SELECT series_name, count(*) AS n FROM seen GROUP BY 1)
SELECT a.series_name AS series_a, b.series_name AS series_b,
  va.n AS viewers_a, vb.n AS viewers_b, count(*) AS shared,
  count(*) / (va.n + vb.n - count(*)) AS jaccard,
  count(*)::double * (SELECT count(DISTINCT user_id) FROM seen) / (va.n::double * vb.n) AS lift
FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.series_name < b.series_name
JOIN viewers va ON va.series_name = a.series_name
JOIN viewers vb ON vb.series_name = b.series_name
GROUP BY 1, 2, 3, 4
