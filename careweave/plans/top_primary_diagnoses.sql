-- Ten most frequent cleaned primary diagnoses of finished episodes per year and provider.
WITH c AS (
  SELECT fyear, procode3, CASE WHEN regexp_matches(diag_01, '^[A-Z][0-9]{4}') THEN substr(diag_01, 1, 5) ELSE substr(diag_01, 1, 4) END AS diagnosis, count(*) AS episodes
  FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') AND diag_01 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY fyear, procode3 ORDER BY episodes DESC, diagnosis ASC) AS rank FROM c)
SELECT fyear, procode3, CAST(rank AS INTEGER) AS rank, diagnosis, episodes FROM r WHERE rank <= 10
