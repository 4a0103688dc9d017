-- Emergency investigation slots 1-11 as long rows; codes as supplied.
SELECT aekey, fyear, procode3, CAST(substr(slot, 8) AS INTEGER) AS investigation_order, investigation
FROM (UNPIVOT (SELECT aekey, fyear, procode3, invest_01, invest_02, invest_03, invest_04, invest_05, invest_06, invest_07, invest_08, invest_09, invest_10, invest_11 FROM emergency_attendances)
      ON invest_01, invest_02, invest_03, invest_04, invest_05, invest_06, invest_07, invest_08, invest_09, invest_10, invest_11 INTO NAME slot VALUE investigation)
