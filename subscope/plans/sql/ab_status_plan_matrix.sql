WITH armed AS (
  SELECT DISTINCT trim(ecid) AS ecid,
    CASE trim(icc) WHEN '71830412' THEN 'A5' WHEN '71830415' THEN 'A4'
                   WHEN '71830420' THEN 'J4' WHEN '71830433' THEN 'J5' END AS test_group
  FROM ab_assignment WHERE trim(ecid) <> ''
),
user_arm AS (
  SELECT DISTINCT v.user_id, a.test_group
  FROM viewing_days v JOIN armed a ON trim(v.ecid) = a.ecid
  WHERE a.test_group IS NOT NULL
),
a1 AS (
  SELECT DISTINCT user_id FROM subscription_days
  WHERE report_date = DATE '2021-03-28' AND closing_active_ind = 1
),
t2rows AS (
  SELECT user_id,
    CASE WHEN closing_active_ind = 1 AND cancelled_subs_ind = 1 THEN 'cancelling'
         WHEN closing_active_ind = 1 THEN 'active' ELSE 'ended' END AS status,
    CASE WHEN contains(lower(trim(subs_product)), 'limited-ads') THEN 'Limited Ads'
         WHEN contains(lower(trim(subs_product)), 'commercial-free') THEN 'Commercial Free'
         ELSE 'Other' END AS plan
  FROM subscription_days WHERE report_date = DATE '2021-05-31'
),
sp AS (
  SELECT a1.user_id, coalesce(t.status, 'gone') AS status, t.plan
  FROM a1 LEFT JOIN t2rows t ON t.user_id = a1.user_id
)
SELECT ua.test_group, sp.status, sp.plan, count(DISTINCT sp.user_id) AS users
FROM user_arm ua JOIN sp ON sp.user_id = ua.user_id
GROUP BY ua.test_group, sp.status, sp.plan
