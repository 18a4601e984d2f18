SELECT payload.screenURI AS screen_uri, payload.targetText AS target_text,
  count(DISTINCT uuid) AS events, count(DISTINCT session.userId) AS users
FROM app_events
WHERE "type" = 'interaction' AND subType = 'click' AND payload.screenURI IS NOT NULL AND payload.targetText IS NOT NULL
GROUP BY 1, 2
