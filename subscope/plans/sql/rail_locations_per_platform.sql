SELECT lower(session.platform) AS platform, lower(payload.location) AS location,
  count(DISTINCT session.userId) AS users
FROM app_events
WHERE starts_with(version, '2.') AND "type" = 'interaction' AND subType = 'click'
  AND payload.productAttributes.name = 'streamly_us'
  AND contains(lower(payload.location), 'network-logo-rail') AND starts_with(lower(payload.location), 'home|')
  AND session.platform IS NOT NULL AND session.userId IS NOT NULL
GROUP BY 1, 2
