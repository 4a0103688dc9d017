-- Episodes ending outside the financial year they were delivered in.
WITH d AS (SELECT epikey, fyear, epiend, CAST(((year(epiend) - CASE WHEN month(epiend) < 4 THEN 1 ELSE 0 END) * 100 + (year(epiend) - CASE WHEN month(epiend) < 4 THEN 1 ELSE 0 END + 1) % 100) AS INTEGER) AS date_fyear FROM inpatient_episodes WHERE epiend IS NOT NULL)
SELECT epikey, fyear, epiend, date_fyear, CAST(date_fyear // 100 - fyear // 100 AS INTEGER) AS years_apart
FROM d WHERE date_fyear <> fyear
