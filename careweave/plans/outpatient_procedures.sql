-- Outpatient procedures: exactly one capital and three digits, not starting X99.
SELECT attendkey, fyear, procode3, code AS procedure_code, CAST(procedure_order AS INTEGER) AS procedure_order
FROM (
  SELECT attendkey, fyear, procode3,
         UNNEST([opertn_01, opertn_02, opertn_03, opertn_04, opertn_05, opertn_06, opertn_07, opertn_08, opertn_09, opertn_10, opertn_11, opertn_12, opertn_13, opertn_14, opertn_15, opertn_16, opertn_17, opertn_18, opertn_19, opertn_20, opertn_21, opertn_22, opertn_23, opertn_24]) AS code,
         UNNEST(range(1, 25)) AS procedure_order
  FROM outpatient_appointments)
WHERE regexp_full_match(code, '[A-Z][0-9]{3}') AND NOT starts_with(code, 'X99')
