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
pu AS (
  SELECT l.month_end, l.provider, l.paid_or_free, l.plan, s.segment, l.user_id,
    max(CASE WHEN l.closing_active_ind = 1 AND l.report_date = l.month_end THEN 1 ELSE 0 END) AS ca,
    max(CASE WHEN l.gross_add_ind = 1 THEN 1 ELSE 0 END) AS ga,
    max(CASE WHEN l.churn_ind = 1 THEN 1 ELSE 0 END) AS ch,
    max(CASE WHEN l.free_trial_eligible_from_today_ind = 1 THEN 1 ELSE 0 END) AS te,
    max(CASE WHEN l.free_trial_converted_today_ind = 1 THEN 1 ELSE 0 END) AS tc
  FROM lab l LEFT JOIN seg s ON s.user_id = l.user_id GROUP BY ALL
),
counts AS (
  SELECT month_end, provider, paid_or_free, segment, plan, count(DISTINCT CASE WHEN ca = 1 THEN user_id END) AS closing_active,
  count(DISTINCT CASE WHEN ga = 1 THEN user_id END) AS gross_adds,
  count(DISTINCT CASE WHEN ch = 1 THEN user_id END) AS churned,
  count(DISTINCT CASE WHEN te = 1 THEN user_id END) AS trial_eligible,
  count(DISTINCT CASE WHEN tc = 1 THEN user_id END) AS trial_converted FROM pu GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT month_end, provider, paid_or_free, segment, 'TOTAL', count(DISTINCT CASE WHEN ca = 1 THEN user_id END) AS closing_active,
  count(DISTINCT CASE WHEN ga = 1 THEN user_id END) AS gross_adds,
  count(DISTINCT CASE WHEN ch = 1 THEN user_id END) AS churned,
  count(DISTINCT CASE WHEN te = 1 THEN user_id END) AS trial_eligible,
  count(DISTINCT CASE WHEN tc = 1 THEN user_id END) AS trial_converted FROM pu GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT month_end, provider, paid_or_free, 'TOTAL', 'TOTAL', count(DISTINCT CASE WHEN ca = 1 THEN user_id END) AS closing_active,
  count(DISTINCT CASE WHEN ga = 1 THEN user_id END) AS gross_adds,
  count(DISTINCT CASE WHEN ch = 1 THEN user_id END) AS churned,
  count(DISTINCT CASE WHEN te = 1 THEN user_id END) AS trial_eligible,
  count(DISTINCT CASE WHEN tc = 1 THEN user_id END) AS trial_converted FROM pu GROUP BY 1, 2, 3
)
SELECT * FROM counts
