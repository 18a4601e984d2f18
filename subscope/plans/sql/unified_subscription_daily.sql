WITH lab AS (
  SELECT *,
    CASE WHEN source IS NULL THEN 'Null' WHEN subs_campaign_id IN ('19', '20') THEN 'GIFT'
         WHEN source = 'IAP' OR subs_payment_provider = 'tv_box' THEN subs_payment_provider ELSE 'WEB' END AS provider,
    CASE WHEN subs_paid_ind = 1 OR subs_campaign_id IN ('19', '20') THEN 'Paid' ELSE 'Free' END AS paid_or_free,
    CASE WHEN contains(lower(trim(subs_product)), 'limited-ads') THEN 'Limited Ads'
         WHEN contains(lower(trim(subs_product)), 'commercial-free') THEN 'Commercial Free' ELSE 'Other' END AS plan,
    last_day(report_date) AS month_end
  FROM (SELECT DISTINCT * FROM subscription_days)
)
SELECT l.subscription_id, l.report_date, l.user_id, l.provider, l.paid_or_free, l.plan, l.closing_active_ind,
  l.gross_add_ind, l.churn_ind, l.cancelled_subs_ind, coalesce(p.cancelled_subs_ind, 0) AS prev_cancelled
FROM lab l LEFT JOIN (SELECT DISTINCT subscription_id, report_date, cancelled_subs_ind FROM subscription_days) p
  ON p.subscription_id = l.subscription_id AND p.report_date = l.report_date - 1
