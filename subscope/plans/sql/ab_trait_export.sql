WITH c AS (
  SELECT DISTINCT trim(ecid) AS ecid, trim(icc) AS icc,
    CASE trim(icc) WHEN '71830412' THEN 'A5' WHEN '71830415' THEN 'A4'
                   WHEN '71830420' THEN 'J4' WHEN '71830433' THEN 'J5' END AS test_group
  FROM ab_assignment WHERE trim(ecid) <> ''
),
p AS (SELECT DISTINCT ecid, test_group FROM c WHERE test_group IS NOT NULL)
SELECT ecid, test_group FROM p
WHERE ecid IN (SELECT ecid FROM p GROUP BY ecid HAVING count(*) = 1)
