-- Inpatient diagnosis slots as long rows, codes cleaned to reporting length.
SELECT epikey, fyear, procode3, CAST(substr(slot, 6) AS INTEGER) AS diag_order,
       CASE WHEN regexp_matches(diagnosis, '^[A-Z][0-9]{4}') THEN substr(diagnosis, 1, 5) ELSE substr(diagnosis, 1, 4) END AS diagnosis
FROM (UNPIVOT (SELECT epikey, fyear, procode3, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 FROM inpatient_episodes)
      ON diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20 INTO NAME slot VALUE diagnosis)
