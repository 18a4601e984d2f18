WITH lab AS (
  SELECT *,
    CASE WHEN source IS NULL THEN 'Null' WHEN subs_campaign_id IN ('19', '20') THEN 'GIFT'
         WHEN source = 'IAP' OR subs_payment_provider = 'tv_box' THEN subs_payment_provider ELSE 'WEB' END AS provider,
    CASE WHEN subs_paid_ind = 1 OR subs_campaign_id IN ('19', '20') THEN 'Paid' ELSE 'Free' END AS paid_or_free,
    CASE WHEN contains(lower(trim(subs_product)), 'limited-ads') THEN 'Limited Ads'
         WHEN contains(lower(trim(subs_product)), 'commercial-free') THEN 'Commercial Free' ELSE 'Other' END AS plan,
    last_day(report_date) AS month_end
  FROM subscription_days
),
seg AS (SELECT DISTINCT user_id, lower(trim(cord_status)) AS segment FROM viewer_profiles),
vd AS (SELECT DISTINCT * FROM viewing_days),
r AS (
  SELECT user_id, date, last_day(date) AS month_end,
    coalesce(total_minutes, coalesce(ad_minutes, 0) + coalesce(content_minutes, 0)) AS m
  FROM vd
),
usage_ AS (
  SELECT month_end, user_id, sum(m) AS minutes, count(DISTINCT CASE WHEN m > 0 THEN date END) AS viewing_days
  FROM r GROUP BY 1, 2
),
popu AS (
  SELECT DISTINCT l.month_end, s.segment, l.plan, l.user_id
  FROM lab l LEFT JOIN seg s ON s.user_id = l.user_id WHERE l.closing_active_ind = 1
),
pu2 AS (
  SELECT p.*, u.minutes FROM popu p LEFT JOIN usage_ u ON u.user_id = p.user_id AND u.month_end = p.month_end
),
cons0 AS (
  SELECT month_end, segment, plan, count(DISTINCT user_id) AS eligible_subs,
    count(DISTINCT CASE WHEN minutes IS NOT NULL THEN user_id END) AS active_subs,
    count(DISTINCT CASE WHEN minutes > 0 THEN user_id END) AS viewing_subs,
    sum(coalesce(minutes, 0)) / 60.0 AS hours
  FROM pu2 GROUP BY 1, 2, 3
  UNION ALL
  SELECT month_end, segment, 'TOTAL', count(*), count(CASE WHEN minutes IS NOT NULL THEN 1 END),
    count(CASE WHEN minutes > 0 THEN 1 END), sum(coalesce(minutes, 0)) / 60.0
  FROM (SELECT DISTINCT month_end, segment, user_id, minutes FROM pu2) GROUP BY 1, 2
  UNION ALL
  SELECT month_end, 'TOTAL', 'TOTAL', count(*), count(CASE WHEN minutes IS NOT NULL THEN 1 END),
    count(CASE WHEN minutes > 0 THEN 1 END), sum(coalesce(minutes, 0)) / 60.0
  FROM (SELECT DISTINCT month_end, user_id, minutes FROM pu2) GROUP BY 1
),
cons AS (
  SELECT *, hours / eligible_subs AS hours_per_sub,
    CASE WHEN viewing_subs > 0 THEN hours / viewing_subs END AS hours_per_viewing_sub
  FROM cons0
)
SELECT month_end, segment, plan, eligible_subs, active_subs, viewing_subs, hours, hours_per_sub, hours_per_viewing_sub
FROM cons
