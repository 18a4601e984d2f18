SELECT DISTINCT subscription_id, report_date, user_id, subs_product, closing_active_ind, subs_start_timestamp
FROM subscription_days WHERE report_date = (SELECT max(report_date) FROM subscription_days)
