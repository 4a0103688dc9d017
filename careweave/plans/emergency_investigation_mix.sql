-- Emergency investigations and treatments per year, provider and code.
WITH x AS (
  SELECT 'investigation' AS kind, fyear, procode3, aekey, code
  FROM (SELECT fyear, procode3, aekey, UNNEST([invest_01, invest_02, invest_03, invest_04, invest_05, invest_06, invest_07, invest_08, invest_09, invest_10, invest_11]) AS code FROM emergency_attendances)
  UNION ALL
  SELECT 'treatment', fyear, procode3, aekey, code
  FROM (SELECT fyear, procode3, aekey, UNNEST([treat_01, treat_02, treat_03, treat_04, treat_05, treat_06, treat_07, treat_08, treat_09, treat_10, treat_11]) AS code FROM emergency_attendances))
SELECT kind, fyear, procode3, code, count(*) AS records, count(DISTINCT aekey) AS attendances
FROM x WHERE code IS NOT NULL GROUP BY ALL
