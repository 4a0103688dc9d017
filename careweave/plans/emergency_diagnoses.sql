-- Emergency diagnosis slots 1-11 as long rows; codes as supplied.
SELECT aekey, fyear, procode3, CAST(substr(slot, 6) AS INTEGER) AS diag_order, diagnosis
FROM (UNPIVOT (SELECT aekey, fyear, procode3, diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11 FROM emergency_attendances)
      ON diag_01, diag_02, diag_03, diag_04, diag_05, diag_06, diag_07, diag_08, diag_09, diag_10, diag_11 INTO NAME slot VALUE diagnosis)
