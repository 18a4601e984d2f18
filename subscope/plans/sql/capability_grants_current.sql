WITH r AS (
  SELECT *, make_date(CAST(batch_year AS INTEGER), CAST(batch_month AS INTEGER), CAST(batch_day AS INTEGER)) AS ld
  FROM capability_grants
),
f AS (SELECT user_capability_id, min(ld) AS load_date FROM r GROUP BY 1),
v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_capability_id ORDER BY ld DESC) AS rn FROM r) WHERE rn = 1)
SELECT v.user_capability_id, v.user_id, lower(trim(v.realm)) AS realm, v.capability_definition_id, v.active_from,
  v.active_to, v.created_timestamp, f.load_date, (v.active_to IS NULL OR v.active_to >= v.active_from) AS valid
FROM v JOIN f ON f.user_capability_id = v.user_capability_id
