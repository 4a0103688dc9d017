-- Finished episodes per year and provider by admission group.
SELECT fyear, procode3,
       count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'elective') AS fae_elective,
       count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'emergency') AS fae_emergency,
       count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'other') AS fae_other
FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') GROUP BY ALL
