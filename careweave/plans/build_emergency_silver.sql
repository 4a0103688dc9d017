-- Silver emergency attendances: coded groups dropped, with deprivation bands.
WITH ranks AS (
  SELECT DISTINCT 'apc' AS dataset, fyear, imd04rk FROM inpatient_episodes WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'opa', fyear, imd04rk FROM outpatient_appointments WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'aae', fyear, imd04rk FROM emergency_attendances WHERE imd04rk IS NOT NULL),
bands AS (
  SELECT dataset, fyear, imd04rk,
         CAST(ntile(10) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_decile,
         CAST(ntile(5) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_quintile
  FROM ranks)
SELECT e.* EXCLUDE (diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, invest_01, invest_02, invest_03, invest_04, invest_05, invest_06, invest_07, invest_08, invest_09, invest_10, invest_11, invest_12, treat_01, treat_02, treat_03, treat_04, treat_05, treat_06, treat_07, treat_08, treat_09, treat_10, treat_11, treat_12, diaga_01, diaga_02, diagscheme, imd04_decile),
       b.imd_decile, b.imd_quintile, CASE WHEN e.imd04rk IS NULL THEN NULL WHEN e.fyear >= 202324 THEN 'IMD19' WHEN year(e.arrivaldate) = 2023 THEN 'IMD19'
              WHEN e.fyear >= 201011 THEN 'IMD10' WHEN e.fyear >= 200708 THEN 'IMD07' ELSE 'IMD04' END AS imd_version
FROM emergency_attendances e LEFT JOIN bands b ON b.dataset = 'aae' AND b.fyear = e.fyear AND b.imd04rk = e.imd04rk
