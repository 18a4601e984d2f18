WITH c AS (
  SELECT DISTINCT trim(ecid) AS ecid, trim(icc) AS icc,
    CASE trim(icc) WHEN '71830412' THEN 'A5' WHEN '71830415' THEN 'A4'
                   WHEN '71830420' THEN 'J4' WHEN '71830433' THEN 'J5' END AS test_group
  FROM ab_assignment WHERE trim(ecid) <> ''
),
g AS (SELECT ecid, count(DISTINCT test_group) AS n FROM c WHERE test_group IS NOT NULL GROUP BY ecid)
SELECT c.ecid, c.icc, c.test_group, coalesce(g.n, 0) > 1 AS contaminated
FROM c LEFT JOIN g ON g.ecid = c.ecid
