WITH subs AS (SELECT DISTINCT * FROM subscription_days),
acq AS (
  SELECT DISTINCT user_id, strftime(report_date, '%Y-%m') AS cohort FROM subs
  WHERE new_acquisition_ind = 1 AND strftime(report_date, '%Y-%m') IN ('2021-01', '2021-02')
),
act AS (SELECT DISTINCT user_id FROM subs WHERE report_date = DATE '2021-03-31' AND closing_active_ind = 1),
ranked AS (
  SELECT acq.user_id, acq.cohort,
    row_number() OVER (PARTITION BY acq.cohort ORDER BY md5('s1' || acq.user_id), acq.user_id) AS rk
  FROM acq JOIN act ON act.user_id = acq.user_id
),
chosen AS (
  SELECT user_id, cohort || CASE WHEN rk <= 1000 THEN '_arm1' ELSE '_arm2' END AS trait
  FROM ranked WHERE rk <= 2000
)
SELECT DISTINCT v.ecid, c.trait FROM chosen c JOIN viewing_days v ON v.user_id = c.user_id
WHERE v.ecid IS NOT NULL
