-- Silver inpatient episodes: narrowed, two codes cleaned, bands and the end-of-spell flag.
WITH ranks AS (
  SELECT DISTINCT 'apc' AS dataset, fyear, imd04rk FROM inpatient_episodes WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'opa', fyear, imd04rk FROM outpatient_appointments WHERE imd04rk IS NOT NULL
  UNION ALL SELECT DISTINCT 'aae', fyear, imd04rk FROM emergency_attendances WHERE imd04rk IS NOT NULL),
bands AS (
  SELECT dataset, fyear, imd04rk,
         CAST(ntile(10) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_decile,
         CAST(ntile(5) OVER (PARTITION BY dataset, fyear ORDER BY imd04rk) AS INTEGER) AS imd_quintile
  FROM ranks),
flag_input AS (SELECT *, coalesce(epistat = 3 AND admidate IS NOT NULL AND disdate IS NOT NULL AND dismeth IS NOT NULL AND dismeth <> '8' AND susspellid IS NOT NULL AND susspellid <> '-1', false) AS eligible, row_number() OVER () AS _rowid FROM inpatient_episodes),
flag_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY CASE WHEN eligible THEN susspellid END
    ORDER BY epistart DESC NULLS LAST, epiorder DESC NULLS LAST, epiend DESC NULLS LAST,
             epikey DESC, fyear DESC, procode3 DESC) AS rn
  FROM flag_input),
flagged AS (SELECT *, eligible AND rn = 1 AS last_episode_in_spell FROM flag_ranked)
SELECT e.* EXCLUDE (diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20, opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24, opdate_01, opdate_02, opdate_03, opdate_04, opdate_05, opdate_06, opdate_07, opdate_08, opdate_09, opdate_10, opdate_11, opdate_12, opdate_13, opdate_14, opdate_15, opdate_16, opdate_17, opdate_18, opdate_19, opdate_20, opdate_21, opdate_22, opdate_23, opdate_24, biresus_1, biresus_2, biresus_3, biresus_4, biresus_5, biresus_6, biresus_7, biresus_8, biresus_9, birordr_1, birordr_2, birordr_3, birordr_4, birordr_5, birordr_6, birordr_7, birordr_8, birordr_9, birstat_1, birstat_2, birstat_3, birstat_4, birstat_5, birstat_6, birstat_7, birstat_8, birstat_9, birweit_1, birweit_2, birweit_3, birweit_4, birweit_5, birweit_6, birweit_7, birweit_8, birweit_9, delmeth_1, delmeth_2, delmeth_3, delmeth_4, delmeth_5, delmeth_6, delmeth_7, delmeth_8, delmeth_9, delplac_1, delplac_2, delplac_3, delplac_4, delplac_5, delplac_6, delplac_7, delplac_8, delplac_9, delstat_1, delstat_2, delstat_3, delstat_4, delstat_5, delstat_6, delstat_7, delstat_8, delstat_9, gestat_1, gestat_2, gestat_3, gestat_4, gestat_5, gestat_6, gestat_7, gestat_8, gestat_9, sexbaby_1, sexbaby_2, sexbaby_3, sexbaby_4, sexbaby_5, sexbaby_6, sexbaby_7, sexbaby_8, sexbaby_9, imd04_decile, eligible, rn, _rowid, last_episode_in_spell)
         REPLACE (CASE WHEN regexp_matches(e.alcdiag, '^[A-Z][0-9]{4}') THEN substr(e.alcdiag, 1, 5) ELSE substr(e.alcdiag, 1, 4) END AS alcdiag, CASE WHEN regexp_matches(e.cause, '^[A-Z][0-9]{4}') THEN substr(e.cause, 1, 5) ELSE substr(e.cause, 1, 4) END AS cause),
       b.imd_decile, b.imd_quintile, CASE WHEN e.imd04rk IS NULL THEN NULL WHEN e.fyear >= 202324 THEN 'IMD19' WHEN year(e.admidate) = 2023 THEN 'IMD19'
              WHEN e.fyear >= 201011 THEN 'IMD10' WHEN e.fyear >= 200708 THEN 'IMD07' ELSE 'IMD04' END AS imd_version,
       e.last_episode_in_spell
FROM flagged e LEFT JOIN bands b ON b.dataset = 'apc' AND b.fyear = e.fyear AND b.imd04rk = e.imd04rk
