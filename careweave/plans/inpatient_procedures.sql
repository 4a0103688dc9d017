-- Inpatient procedure and date pairs; codes must start with a capital letter.
SELECT epikey, fyear, procode3, date, CASE WHEN regexp_matches(code, '^[A-Z][0-9]{4}') THEN substr(code, 1, 5) ELSE substr(code, 1, 4) END AS procedure_code, procedure_order
FROM (
  SELECT epikey, fyear, procode3,
         UNNEST([opdate_01, opdate_02, opdate_03, opdate_04, opdate_05, opdate_06, opdate_07, opdate_08, opdate_09, opdate_10, opdate_11, opdate_12, opdate_13, opdate_14, opdate_15, opdate_16, opdate_17, opdate_18, opdate_19, opdate_20, opdate_21, opdate_22, opdate_23, opdate_24]) AS date,
         UNNEST([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code,
         UNNEST(range(1, 25)) AS procedure_order
  FROM inpatient_episodes)
WHERE regexp_matches(code, '^[A-Z]')
