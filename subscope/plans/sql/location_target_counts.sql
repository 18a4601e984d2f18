SELECT payload.location AS location, payload.targetText AS target_text, count(DISTINCT uuid) AS events
FROM app_events
WHERE lower(session.platform) = 'firetv' AND starts_with(version, '2.') AND "type" = 'interaction'
  AND payload.productAttributes.name = 'streamly_us'
  AND starts_with(lower(payload.location), 'home|tabbed-content|')
  AND payload.location IS NOT NULL AND payload.targetText IS NOT NULL
GROUP BY 1, 2
