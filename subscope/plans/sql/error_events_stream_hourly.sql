SELECT date_trunc('hour', received_timestamp) AS hour_start, payload.code AS code, count(DISTINCT uuid) AS errors
FROM app_events WHERE "type" = 'error' GROUP BY 1, 2
