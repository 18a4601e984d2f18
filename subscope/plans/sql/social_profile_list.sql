WITH r AS (
  SELECT response_id, body::JSON AS b FROM social_responses WHERE endpoint IN ('aggregated-metrics', 'fans')
),
p AS (SELECT response_id, b, unnest(range(CAST(json_array_length(b, '$.header[0].rows') AS BIGINT))) AS i FROM r)
SELECT json_extract_string(b, '$.header[0].rows[' || i || '].id') AS profile_id,
  json_extract_string(b, '$.header[0].rows[' || i || '].platform') AS profile_platform,
  count(DISTINCT response_id) AS responses
FROM p GROUP BY 1, 2
