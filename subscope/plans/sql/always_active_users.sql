SELECT user_id, count(*) AS active_days FROM (
  SELECT DISTINCT user_id, report_date FROM subscription_days
  WHERE closing_active_ind = 1 AND report_date BETWEEN DATE '2021-03-01' AND DATE '2021-03-28')
GROUP BY user_id HAVING count(*) = 28
