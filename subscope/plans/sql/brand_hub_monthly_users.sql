WITH e AS (
  SELECT json_extract_string(session_json, '$.userid') AS user_id,
    strftime(timezone('America/New_York', timezone('UTC', received_timestamp)), '%Y-%m') AS est_month
  FROM app_events
  WHERE dt BETWEEN '2021-03-01' AND '2021-07-01' AND starts_with(version, '2.') AND "type" = 'interaction'
    AND subType = 'click' AND payload.productAttributes.name = 'streamly_us' AND session.platform = 'roku'
    AND session.flow <> 'anonymous'
    AND (starts_with(lower(payload.location), 'channel/') OR starts_with(lower(payload.location), 'channel|'))
),
p AS (SELECT DISTINCT user_id, cord_status AS segment FROM viewer_profiles)
SELECT e.est_month, p.segment, count(DISTINCT e.user_id) AS users
FROM e JOIN p ON p.user_id = e.user_id GROUP BY 1, 2
