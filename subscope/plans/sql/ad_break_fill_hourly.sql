WITH s AS (
  SELECT event_id, any_value(api.request.headers.x_request_query_params) AS q, any_value(api.request.uri) AS uri,
    any_value(api.response.body.vendorAttributes.sid) AS sid, any_value(api.response.body.cuePoints) AS cues,
    any_value(api.response.epoch) AS epoch, any_value(ad_count) AS ad_count
  FROM ad_sessions GROUP BY event_id
),
p AS (
  SELECT *, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'adCsid=') AND length(x) > 7)[1], 8) AS csid, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'adProfile=') AND length(x) > 10)[1], 11) AS profile, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'product=') AND length(x) > 8)[1], 9) AS brand FROM s
  WHERE starts_with(uri, '/v1/streaming/video/') AND sid IS NOT NULL AND coalesce(len(cues), 0) > 0
),
d AS (
  SELECT *, string_split(csid, '%2F')[2] AS grp, string_split(csid, '%2F')[3] AS dev,
    string_split(profile, '_')[3] AS kind FROM p
),
r AS (
  SELECT strftime(to_timestamp(epoch) AT TIME ZONE 'UTC', '%m/%d/%y') AS date,
    strftime(to_timestamp(epoch) AT TIME ZONE 'UTC', '%m/%d/%y %H:00:00') AS hour, brand,
    CASE WHEN kind = 'chromecast' THEN 'chromecast'
         WHEN grp = 'web' AND dev IN ('', 'macos', 'desktop') THEN 'desktop-web'
         WHEN grp = 'web' AND dev IN ('ios', 'android') THEN 'mobile-web' ELSE dev END AS device,
    CASE WHEN ad_count = 0 THEN 1 ELSE 0 END AS z, CASE WHEN ad_count > 0 THEN 1 ELSE 0 END AS s
  FROM d
)
SELECT date, hour, brand, device, CAST(sum(z) AS BIGINT) AS zero_breaks, CAST(sum(s) AS BIGINT) AS some_breaks
FROM r WHERE brand IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2, 3, 4
