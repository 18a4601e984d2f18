WITH RECURSIVE used AS (
  SELECT DISTINCT user_id, nullif(trim(ecid, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '), '') AS ecid
  FROM (SELECT user_id, ecid FROM viewing_days UNION ALL SELECT user_id, ecid FROM content_viewing)
), links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM used a JOIN used b ON a.ecid = b.ecid AND a.user_id <> b.user_id
), reached AS (
  SELECT DISTINCT user_id, user_id AS other FROM used
  UNION
  SELECT r.user_id, l.b FROM reached r JOIN links l ON l.a = r.other
), members AS (SELECT user_id, min(other) AS household_id FROM reached GROUP BY 1)
SELECT m.user_id, m.household_id, s.users, s.devices
FROM members m JOIN (
  SELECT household_id, count(DISTINCT user_id) AS users, count(DISTINCT ecid) AS devices
  FROM members JOIN used USING (user_id) GROUP BY 1
) s USING (household_id)
