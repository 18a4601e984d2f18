WITH r AS (
  SELECT DISTINCT uuid, received_timestamp, string_split(payload.referringScreenLocation, '|') AS p FROM app_events
  WHERE version = '2.2.0' AND "type" = 'browse' AND subType = 'view' AND payload.productAttributes.name = 'streamly_us'
)
SELECT uuid, received_timestamp, p[1] AS a, p[2] AS b, p[3] AS c, p[4] AS d, p[5] AS e FROM r
WHERE lower(p[1]) = 'home' AND lower(p[2]) = 'content-grid'
ORDER BY received_timestamp DESC, uuid LIMIT 100
