-- Each provider's rows against its previous financial year.
WITH d AS (
  SELECT 'apc' AS dataset, procode3, fyear FROM inpatient_episodes
  UNION ALL SELECT 'opa', procode3, fyear FROM outpatient_appointments
  UNION ALL SELECT 'aae', procode3, fyear FROM emergency_attendances),
c AS (SELECT dataset, procode3, fyear, count(*) AS rows FROM d GROUP BY ALL)
SELECT c.dataset, c.procode3, c.fyear, c.rows, p.rows AS previous_rows,
       CAST(c.rows AS DOUBLE) / p.rows - 1 AS growth
FROM c LEFT JOIN c p ON p.dataset = c.dataset AND p.procode3 = c.procode3
  AND p.fyear = (c.fyear // 100 - 1) * 100 + (c.fyear // 100) % 100
