WITH lab AS (
  SELECT *,
    CASE WHEN source IS NULL THEN 'Null' WHEN subs_campaign_id IN ('19', '20') THEN 'GIFT'
         WHEN source = 'IAP' OR subs_payment_provider = 'tv_box' THEN subs_payment_provider ELSE 'WEB' END AS provider,
    CASE WHEN subs_paid_ind = 1 OR subs_campaign_id IN ('19', '20') THEN 'Paid' ELSE 'Free' END AS paid_or_free,
    CASE WHEN contains(lower(trim(subs_product)), 'limited-ads') THEN 'Limited Ads'
         WHEN contains(lower(trim(subs_product)), 'commercial-free') THEN 'Commercial Free' ELSE 'Other' END AS plan,
    last_day(report_date) AS month_end
  FROM subscription_days
)
SELECT DISTINCT CAST(date_trunc('week', l.report_date) AS DATE) + 6 AS week_end, l.plan, l.provider,
  lower(trim(p.contact_email)) AS email, 'reinstated' AS status
FROM lab l JOIN viewer_profiles p ON p.user_id = l.user_id
WHERE l.reinstate_ind = 1 AND trim(p.contact_email) <> ''
