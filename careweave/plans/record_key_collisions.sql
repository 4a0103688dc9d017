-- Inpatient keys seen in more than one financial year.
SELECT epikey, count(DISTINCT fyear) AS years, count(*) AS rows, min(fyear) AS first_fyear, max(fyear) AS last_fyear
FROM inpatient_episodes GROUP BY epikey HAVING count(DISTINCT fyear) > 1
