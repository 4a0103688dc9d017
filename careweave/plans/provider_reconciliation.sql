-- Episode and admission counts beside the admission-group split.
WITH c AS (SELECT fyear, procode3, count(*) AS fce, CAST(sum(fae) AS BIGINT) AS fae
           FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') GROUP BY ALL),
g AS (SELECT fyear, procode3,
             count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'elective') AS fae_elective,
             count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'emergency') AS fae_emergency,
             count(*) FILTER (WHERE CASE WHEN substr(admimeth, 1, 1) = '2' THEN 'emergency' WHEN substr(admimeth, 1, 1) = '1' THEN 'elective' ELSE 'other' END = 'other') AS fae_other
      FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') GROUP BY ALL)
SELECT c.fyear, c.procode3, c.fce, c.fae, g.fae_elective, g.fae_emergency, g.fae_other
FROM c JOIN g USING (fyear, procode3)
