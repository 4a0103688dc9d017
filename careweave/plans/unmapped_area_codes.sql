-- District and region codes the area lookups cannot recode.
SELECT 'district' AS lookup, CAST(e.fyear // 100 AS INTEGER) AS year, e.resladst AS code, count(*) AS rows
FROM inpatient_episodes e
WHERE e.fyear BETWEEN 200910 AND 201415 AND e.resladst IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM district_lookup l WHERE l.year = e.fyear // 100 AND l.resladst = e.resladst)
GROUP BY ALL
UNION ALL
SELECT 'region', CAST(NULL AS INTEGER), e.resgor, count(*)
FROM inpatient_episodes e
WHERE e.resgor IS NOT NULL AND NOT EXISTS (SELECT 1 FROM region_lookup l WHERE l.resgor = e.resgor)
GROUP BY ALL
