SELECT payload.element AS element, payload.targetURI AS target_uri, payload.targetText AS target_text,
  count(DISTINCT uuid) AS events, count(DISTINCT session.userId) AS users
FROM app_events
WHERE "type" = 'interaction' AND subType = 'click' AND lower(session.platform) = 'web' AND session.flow = 'anonymous'
  AND payload.element IS NOT NULL AND payload.targetURI IS NOT NULL AND payload.targetText IS NOT NULL
GROUP BY 1, 2, 3
