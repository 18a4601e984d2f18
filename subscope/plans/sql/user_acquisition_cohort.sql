SELECT user_id, min(report_date) AS first_acquired, last_day(min(report_date)) AS cohort_month_end
FROM subscription_days WHERE new_acquisition_ind = 1 GROUP BY user_id
