WITH days AS (
  SELECT DISTINCT subscription_id, report_date, user_id, subs_product, subs_payment_provider, subs_paid_ind,
    cancelled_subs_ind, closing_active_ind
  FROM subscription_days
), runs AS (
  SELECT *, report_date - CAST(row_number() OVER (
    PARTITION BY subscription_id, user_id, subs_product, subs_payment_provider, subs_paid_ind,
      cancelled_subs_ind, closing_active_ind ORDER BY report_date) AS integer) AS run
  FROM days
)
SELECT subscription_id, min(report_date) AS valid_from, max(report_date) AS valid_to, user_id, subs_product,
  subs_payment_provider, subs_paid_ind, cancelled_subs_ind, closing_active_ind,
  max(report_date) = (SELECT max(report_date) FROM days) AS is_current
FROM runs
GROUP BY subscription_id, user_id, subs_product, subs_payment_provider, subs_paid_ind, cancelled_subs_ind,
  closing_active_ind, run
