WITH r AS (
  SELECT string_split(payload.location, '|') AS p FROM app_events
  WHERE version = '2.2.0' AND "type" = 'interaction' AND payload.productAttributes.name = 'streamly_us'
)
SELECT DISTINCT lower(p[1]) AS a, lower(p[2]) AS b, lower(p[3]) AS c FROM r
WHERE lower(p[1]) = 'home' AND lower(p[2]) = 'content-grid' AND p[3] IS NOT NULL
