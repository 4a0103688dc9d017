-- Deciles and quintiles dealt over the distinct ranks of each dataset and year.
WITH ranks AS (
  SELECT DISTINCT 'apc' AS dataset, fyear, imd04rk FROM inpatient_episodes WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'opa', fyear, imd04rk FROM outpatient_appointments WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'aae', fyear, imd04rk FROM emergency_attendances WHERE imd04rk IS NOT NULL),
bands AS (
  SELECT dataset, fyear, imd04rk,
         CAST(ntile(10) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_decile,
         CAST(ntile(5) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_quintile
  FROM ranks)
SELECT dataset, fyear, imd04rk, imd_decile, imd_quintile FROM bands
