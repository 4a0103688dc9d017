-- Records per dataset, year, deprivation quintile and edition.
WITH ranks AS (
  SELECT DISTINCT 'apc' AS dataset, fyear, imd04rk FROM inpatient_episodes WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'opa', fyear, imd04rk FROM outpatient_appointments WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'aae', fyear, imd04rk FROM emergency_attendances WHERE imd04rk IS NOT NULL),
bands AS (
  SELECT dataset, fyear, imd04rk,
         CAST(ntile(10) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_decile,
         CAST(ntile(5) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_quintile
  FROM ranks),
records AS (
  SELECT 'apc' AS dataset, epikey AS record_key, fyear, imd04rk, admidate AS d FROM inpatient_episodes
  UNION ALL SELECT 'opa', attendkey, fyear, imd04rk, apptdate FROM outpatient_appointments
  UNION ALL SELECT 'aae', aekey, fyear, imd04rk, arrivaldate FROM emergency_attendances),
attached AS (
  SELECT r.dataset, r.record_key, r.fyear, r.imd04rk, b.imd_decile, b.imd_quintile,
         CASE WHEN r.imd04rk IS NULL THEN NULL
              WHEN r.fyear >= 202324 THEN 'IMD19'
              WHEN year(r.d) = 2023 THEN 'IMD19'
              WHEN r.fyear >= 201011 THEN 'IMD10'
              WHEN r.fyear >= 200708 THEN 'IMD07'
              ELSE 'IMD04' END AS imd_version
  FROM records r LEFT JOIN bands b
    ON b.dataset = r.dataset AND b.fyear = r.fyear AND b.imd04rk = r.imd04rk)
SELECT dataset, fyear, imd_quintile, imd_version, count(*) AS rows FROM attached GROUP BY ALL
