WITH r AS (
  SELECT response_id, requested_at, platform, body::JSON AS b FROM social_responses WHERE endpoint = 'fans'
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
SELECT profile_id, platform, date, followers FROM (
  SELECT profile_id, profile_platform AS platform, date, value AS followers,
    row_number() OVER (PARTITION BY profile_id, profile_platform, date ORDER BY requested_at DESC, response_id DESC) AS rn
  FROM long)
WHERE rn = 1
