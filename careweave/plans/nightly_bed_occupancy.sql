-- Beds in use by provider and night, by listing the nights of every episode.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY epikey, fyear
    ORDER BY procode3 NULLS FIRST, epistart NULLS FIRST, epiend NULLS FIRST, admimeth NULLS FIRST) AS rn FROM inpatient_episodes),
nights AS (SELECT procode3, admimeth, CAST(UNNEST(generate_series(epistart, epiend - 1, INTERVAL 1 DAY)) AS DATE) AS night
           FROM numbered WHERE rn = 1 AND epiend > epistart)
SELECT procode3, night, count(*) AS occupied, count(*) FILTER (starts_with(admimeth, '2')) AS emergency FROM nights GROUP BY ALL
