SELECT count(DISTINCT user_id) AS users,
  count(DISTINCT CASE WHEN cord_status IS NOT NULL AND trim(cord_status) <> '' THEN user_id END) AS segmented_users
FROM viewer_profiles
