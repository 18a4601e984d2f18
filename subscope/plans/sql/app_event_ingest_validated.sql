WITH e AS (
  SELECT DISTINCT uuid, timestamp, received_timestamp, dt, "type", subType, session.platform AS platform,
    session.userId AS user_id,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
         THEN TRY_CAST(replace(timestamp, 'Z', '') AS TIMESTAMP) END AS event_ts
  FROM app_events
)
SELECT uuid, event_ts, received_timestamp, dt, "type" AS type, subType AS sub_type, lower(platform) AS platform, user_id,
  received_timestamp > event_ts + INTERVAL 1 HOUR AS late
FROM e WHERE event_ts IS NOT NULL
