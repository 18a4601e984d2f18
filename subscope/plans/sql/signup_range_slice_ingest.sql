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
)
SELECT email, min(ts) AS first_seen, CAST(timezone('America/New_York', timezone('UTC', min(ts))) AS DATE) AS joined_date
FROM s2 WHERE email IS NOT NULL AND ts IS NOT NULL AND day_folder = '2021/04/15' AND hhmmss BETWEEN '090000' AND '120000'
GROUP BY email
