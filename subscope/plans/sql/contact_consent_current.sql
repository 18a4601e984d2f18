WITH e AS (
  SELECT lower(trim(email)) AS email, try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS ts,
    CASE lower(trim(event)) WHEN 'signup' THEN 'subscribed' WHEN 'unsubscribe' THEN 'unsubscribed' END AS status
  FROM signup_feed
)
SELECT email, arg_max(status, (ts, status)) AS status, max(ts) AS last_event_at
FROM e WHERE email <> '' AND ts IS NOT NULL AND status IS NOT NULL GROUP BY email
