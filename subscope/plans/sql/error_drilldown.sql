SELECT DISTINCT uuid,
  strftime(try_strptime(substr(timestamp, 1, 19), '%Y-%m-%dT%H:%M:%S'), '%d-%b-%Y') AS date,
  timestamp, session.userId AS userid, payload.productAttributes.name AS app_name,
  payload.productAttributes.version AS app_version, session.platform AS device,
  payload.clientAttributes.os.version AS os_version, subType AS subtype, payload."type" AS error_type,
  payload.severity AS severity, payload.code AS code, payload.name AS error_name, payload.message AS error_message,
  payload.screenName AS screen_name, payload.errorAction AS error_action
FROM app_events
WHERE dt = '2021-05-01' AND version = '2.2.0' AND "type" = 'error' AND payload.code = 'PlanLookupError.noPlansReturned'
