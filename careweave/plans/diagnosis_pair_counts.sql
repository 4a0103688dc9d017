-- Pairs of diagnosis categories seen together in at least five episodes per year.
WITH d AS (
  SELECT epikey, fyear, CASE WHEN regexp_matches(diagnosis, '^[A-Z][0-9]{4}') THEN substr(diagnosis, 1, 5) ELSE substr(diagnosis, 1, 4) END AS diagnosis
  FROM (UNPIVOT (SELECT epikey, fyear, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 FROM inpatient_episodes)
        ON diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 INTO NAME slot VALUE diagnosis)),
cats AS (SELECT DISTINCT fyear, epikey, substr(diagnosis, 1, 3) AS c FROM d WHERE length(diagnosis) >= 3)
SELECT a.fyear, a.c AS code_a, b.c AS code_b, count(*) AS episodes
FROM cats a JOIN cats b ON a.fyear = b.fyear AND a.epikey = b.epikey AND a.c < b.c
GROUP BY ALL HAVING count(*) >= 5
