WITH s AS (
  SELECT DISTINCT event_id, api.request.headers.x_request_query_params AS q FROM ad_sessions
)
SELECT event_id, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'adCsid=') AND length(x) > 7)[1], 8) AS ad_csid, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'adProfile=') AND length(x) > 10)[1], 11) AS ad_profile, substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'adCaid=') AND length(x) > 7)[1], 8) AS ad_caid,
  substr(list_filter(string_split(q, '&'), lambda x: starts_with(x, 'product=') AND length(x) > 8)[1], 9) AS product, CAST(len(string_split(q, '&')) AS INTEGER) AS n_params,
  len(list_filter(string_split(q, '&'), lambda x: split_part(x, '=', 1) = 'product')) > 1 AS product_repeated
FROM s
