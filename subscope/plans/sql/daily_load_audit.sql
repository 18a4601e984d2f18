WITH counts AS (
  SELECT 'subscription_days' AS table_name, report_date::date AS day, sum(n) AS stored, count(*) AS kept
  FROM (SELECT *, count(*) AS n FROM subscription_days GROUP BY ALL) GROUP BY 1, 2
  UNION ALL
  SELECT 'viewing_days' AS table_name, date::date AS day, sum(n) AS stored, count(*) AS kept
  FROM (SELECT *, count(*) AS n FROM viewing_days GROUP BY ALL) GROUP BY 1, 2
  UNION ALL
  SELECT 'content_viewing' AS table_name, date::date AS day, sum(n) AS stored, count(*) AS kept
  FROM (SELECT *, count(*) AS n FROM content_viewing GROUP BY ALL) GROUP BY 1, 2
  UNION ALL
  SELECT 'app_events' AS table_name, dt::date AS day, sum(n) AS stored, count(*) AS kept
  FROM (SELECT *, count(*) AS n FROM app_events GROUP BY ALL) GROUP BY 1, 2
), days AS (
  SELECT table_name, unnest(range(min(day)::timestamp, max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY))::date AS day
  FROM counts GROUP BY 1
), filled AS (
  SELECT table_name, day, coalesce(stored, 0)::bigint AS stored, coalesce(kept, 0) AS kept
  FROM days LEFT JOIN counts USING (table_name, day)
), known AS (
  SELECT *, avg(kept) OVER (PARTITION BY table_name ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual
  FROM filled
)
SELECT table_name, day, stored AS stored_rows, stored - kept AS repeats, usual,
  CASE WHEN stored = 0 THEN 'missing' WHEN kept < usual / 2 THEN 'thin'
    WHEN stored - kept > kept / 2 THEN 'repeated' ELSE 'ok' END AS status
FROM known
