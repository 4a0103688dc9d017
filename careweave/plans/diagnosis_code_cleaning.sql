-- Every distinct raw diagnosis value with its cleaned code and count.
WITH v AS (
  SELECT UNNEST([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12, diag_13, diag_14, diag_15, diag_16, diag_17, diag_18, diag_19, diag_20, alcdiag, cause]) AS raw FROM inpatient_episodes
  UNION ALL SELECT UNNEST([diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11, diag_12]) FROM outpatient_appointments)
SELECT raw, CASE WHEN regexp_matches(raw, '^[A-Z][0-9]{4}') THEN substr(raw, 1, 5) ELSE substr(raw, 1, 4) END AS cleaned, count(*) AS occurrences,
       coalesce(regexp_full_match(raw, '[A-Z][0-9]{3}.{0,2}', 's'), false) AS well_formed
FROM v WHERE raw IS NOT NULL GROUP BY raw
