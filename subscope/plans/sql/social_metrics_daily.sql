WITH r AS (
  SELECT response_id, requested_at, platform, body::JSON AS b FROM social_responses WHERE endpoint = 'aggregated-metrics'
),
p AS (SELECT *, unnest(range(CAST(json_array_length(b, '$.header[0].rows') AS BIGINT))) AS i FROM r),
d AS (SELECT *, unnest(range(CAST(json_array_length(b, '$.header[1].rows') AS BIGINT))) AS j FROM p),
long AS (
  SELECT response_id, requested_at,
    json_extract_string(b, '$.header[0].rows[' || i || '].id') AS profile_id,
    json_extract_string(b, '$.header[0].rows[' || i || '].platform') AS profile_platform,
    json_extract_string(b, '$.header[2].rows[0]') AS metric,
    CAST(json_extract_string(b, '$.header[1].rows[' || j || ']') AS DATE) AS date,
    TRY_CAST(json_extract_string(b, '$.data[' || i || '][' || j || ']') AS DOUBLE) AS value
  FROM d
)
SELECT profile_id, profile_platform, date,
  sum(CASE WHEN metric = 'interactions' THEN value END) AS interactions,
  sum(CASE WHEN metric = 'insights_impressions' THEN value END) AS insights_impressions,
  sum(CASE WHEN metric = 'insights_post_clicks' THEN value END) AS insights_post_clicks,
  sum(CASE WHEN metric = 'insights_reach_per_content' THEN value END) AS insights_reach_per_content,
  sum(CASE WHEN metric = 'page_posts' THEN value END) AS page_posts
FROM long GROUP BY 1, 2, 3
