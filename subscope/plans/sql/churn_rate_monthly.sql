WITH lab AS (
  SELECT user_id, report_date, closing_active_ind, churn_ind,
    CASE WHEN source IS NULL THEN 'Null' WHEN subs_campaign_id IN ('19', '20') THEN 'GIFT'
         WHEN source = 'IAP' OR subs_payment_provider = 'tv_box' THEN subs_payment_provider ELSE 'WEB' END AS provider,
    CASE WHEN contains(lower(trim(subs_product)), 'limited-ads') THEN 'Limited Ads'
         WHEN contains(lower(trim(subs_product)), 'commercial-free') THEN 'Commercial Free' ELSE 'Other' END AS plan
  FROM subscription_days
),
opening AS (
  SELECT DISTINCT last_day(report_date + 1) AS month_end, provider, plan, user_id
  FROM lab WHERE closing_active_ind = 1 AND report_date = last_day(report_date) AND user_id IS NOT NULL
)
SELECT month_end, provider, plan, count(*) AS opening_subs,
  count(*) FILTER (WHERE churned) AS churned_subs,
  count(*) FILTER (WHERE churned) / count(*) AS churn_rate
FROM (
  SELECT *, (month_end, user_id) IN (SELECT (last_day(report_date), user_id) FROM lab WHERE churn_ind = 1) AS churned
  FROM opening
)
WHERE month_end <= (SELECT max(last_day(report_date)) FROM subscription_days)
GROUP BY 1, 2, 3
