WITH r AS (
  SELECT *, make_date(CAST(batch_year AS INTEGER), CAST(batch_month AS INTEGER), CAST(batch_day AS INTEGER)) AS ld
  FROM subscription_days
),
f AS (SELECT *, row_number() OVER (PARTITION BY subscription_id, report_date ORDER BY ld) AS rn FROM r)
SELECT subscription_id, report_date, user_id, subs_product, closing_active_ind, churn_ind, ld AS load_date,
  datediff('day', report_date, ld) > 1 AS late
FROM f WHERE rn = 1
