-- Finished episodes and summed admission flags per year and provider.
SELECT fyear, procode3, count(*) AS fce, CAST(sum(fae) AS BIGINT) AS fae
FROM inpatient_episodes WHERE fce = 1 AND epistat = 3 AND classpat IN ('1', '2', '5') GROUP BY ALL
