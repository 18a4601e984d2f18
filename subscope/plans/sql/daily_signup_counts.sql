WITH s AS (
  SELECT file_name, line_no,
    CASE WHEN trim(email) <> '' THEN lower(trim(email)) END AS email,
    try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS ts,
    regexp_extract(file_name, '(\d{4}/\d{2}/\d{2})/[^/]*$', 1) AS day_folder,
    regexp_extract(file_name, '(\d{6})\.json\.gz$', 1) AS hhmmss
  FROM signup_feed WHERE lower(trim(event)) = 'signup'
),
s2 AS (
  SELECT *, CAST(timezone('America/New_York', timezone('UTC', ts)) AS DATE) AS joined_date,
    NOT (ends_with(email, '@staff.streamly.example') OR ends_with(email, '@test.streamly.example')) AS ext,
    date_trunc('hour', ts) AS hour_start,
    try_strptime(day_folder || ' ' || hhmmss, '%Y/%m/%d %H%M%S') AS file_ts
  FROM s
),
c AS (SELECT joined_date, count(DISTINCT email) AS n FROM s2 WHERE ts IS NOT NULL AND email IS NOT NULL AND ext GROUP BY 1),
days AS (
  SELECT CAST(unnest(generate_series(min(joined_date), max(joined_date), INTERVAL 1 DAY)) AS DATE) AS joined_date
  FROM s2 WHERE ts IS NOT NULL
)
SELECT d.joined_date, CAST(coalesce(c.n, 0) AS BIGINT) AS email_count FROM days d LEFT JOIN c ON c.joined_date = d.joined_date
