-- Emergency treatment slots 1-11 as long rows; codes as supplied.
SELECT aekey, fyear, procode3, CAST(substr(slot, 7) AS INTEGER) AS treatment_order, treatment
FROM (UNPIVOT (SELECT aekey, fyear, procode3, treat_01, treat_02, treat_03, treat_04, treat_05, treat_06, treat_07, treat_08, treat_09, treat_10, treat_11 FROM emergency_attendances)
      ON treat_01, treat_02, treat_03, treat_04, treat_05, treat_06, treat_07, treat_08, treat_09, treat_10, treat_11 INTO NAME slot VALUE treatment)
